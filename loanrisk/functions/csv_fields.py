"""Split a CSV record held in one string column into its field texts.

The grammar is the one of Python's ``csv`` reader with default settings:
fields are split at commas; a field that *opens* with a double quote runs to
its closing quote, a doubled quote inside stands for one quote, and the quotes
are dropped; characters after the closing quote stay in the field; a quote
that is never closed runs to the end of the line.  An empty or blank line is
one field.

Lines without any quote take the cheap ``split`` path; only quoted lines pay
for the regular expression.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a quoted field: any non-quote characters and doubled quotes.  The
# quantifiers never give back what they took, so that a line with thousands of
# doubled quotes needs no stack.
QUOTED_BODY = '[^"]*+(?:""[^"]*+)*+'

# One field followed by its terminating comma (a comma is appended to the
# line first): a closed quoted field with optional trailing text, an unclosed
# quoted field running to the end, or a plain field.
FIELD_PATTERN = f'(?s)("{QUOTED_BODY}"(?:[^",][^,]*)?|".*|[^,]*),'

# A closed quoted field: body, closing quote, then text not starting with a quote.
CLOSED_FIELD_PATTERN = f'(?s)^"({QUOTED_BODY})"((?:[^"].*)?)$'


def unquote_field(field: Column) -> Column:
    """A raw field text as the reader sees it: quotes of a quoted field removed."""
    closed = F.concat(
        F.replace(F.regexp_extract(field, CLOSED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(field, CLOSED_FIELD_PATTERN, 2),
    )
    unclosed = F.replace(F.substring(field, 2, 1 << 30), F.lit('""'), F.lit('"'))
    return (
        F.when(~field.startswith('"'), field)
        .when(field.rlike(CLOSED_FIELD_PATTERN), closed)
        .otherwise(unclosed)
    )


def raw_csv_fields(value: Column) -> Column:
    """``array<string>`` of the fields of one CSV record, quoted fields still quoted.

    Its size is the record's field count.  Built only from code-generated
    expressions; apply :func:`unquote_field` to the fields actually used.
    """
    quoted = F.regexp_extract_all(F.concat(value, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.when(F.instr(value, '"') == 0, F.split(value, ",", -1)).otherwise(quoted)


def csv_fields(value: Column) -> Column:
    """``array<string>`` of the fields of one CSV record, unquoted; never empty."""
    return F.transform(raw_csv_fields(value), unquote_field)
