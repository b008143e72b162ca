"""SQL fragments (DuckDB dialect) that state the line rules independently of Spark.

They restate the CSV grammar, number grammars, reject reasons and both
scoring models over the raw tables, so that tests can compare every Spark
query with a plain SQL statement of what it returns.
"""

from __future__ import annotations


# The statements' own patterns, in DuckDB's dialect.
FIELD_PATTERN = '("[^"]*(?:""[^"]*)*"(?:[^",][^,]*)?|"[^"]*(?:""[^"]*)*|[^,]*),'
CLOSED_FIELD_PATTERN = '(?s)^"([^"]*(?:""[^"]*)*)"((?:[^"].*)?)$'
_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*"
DOUBLE_TEXT = f"^{_SPACE}([+-]?(?:(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))){_SPACE}$"
INTEGER_TEXT = f"^{_SPACE}([+-]?[0-9]+){_SPACE}$"
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def sql_literal(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _double(x: str) -> str:
    core = f"regexp_extract({x}, {sql_literal(DOUBLE_TEXT)}, 1)"
    return (
        f"(CASE WHEN {x} IS NULL OR {core} = '' THEN NULL "
        f"WHEN lower({core}) LIKE '%nan' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN lower({core}) LIKE '%inf%' THEN CASE WHEN {core} LIKE '-%' THEN CAST('-inf' AS DOUBLE) "
        f"ELSE CAST('inf' AS DOUBLE) END "
        f"ELSE coalesce(TRY_CAST({core} AS DOUBLE), CASE WHEN {core} LIKE '-%' THEN CAST('-inf' AS DOUBLE) "
        f"ELSE CAST('inf' AS DOUBLE) END) END)"
    )


def _bigint(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, {sql_literal(INTEGER_TEXT)}, 1), '') AS BIGINT)"


def _date(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, {sql_literal(ISO_DATE)}) THEN TRY_CAST({x} AS DATE) END)"


def _finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND NOT isinf({x}))"


def repayment_sql(a: str, r: str, n: str) -> str:
    return f"({a} * (1e0 + ({r} / 100e0) * (CAST({n} AS DOUBLE) / 12e0)))"


def reject_reason_sql(a: str, r: str, n: str, n_fields: str | None = None) -> str:
    first = f"WHEN {n_fields} < 6 THEN 'too_few_fields' " if n_fields else ""
    return (
        f"(CASE {first}"
        f"WHEN NOT {_finite(a)} THEN 'bad_amount' "
        f"WHEN {a} <= 0 THEN 'non_positive_amount' "
        f"WHEN NOT {_finite(r)} THEN 'bad_rate' "
        f"WHEN {n} IS NULL THEN 'bad_term' "
        f"WHEN {n} = 0 THEN 'zero_term' "
        f"WHEN {a} < 1e-6 OR abs({a}) >= 9e12 OR abs({repayment_sql(a, r, n)}) >= 9e12 THEN 'out_of_range' "
        f"END)"
    )


def score_sql(model: str, a: str, r: str, n: str) -> str:
    if model == "tiered":
        raw = (
            f"(((CASE WHEN {r} <= 6e0 THEN 780e0 WHEN {r} <= 10e0 THEN 700e0 ELSE 600e0 END"
            f" + least(30e0, CAST({n} AS DOUBLE) / 3e0)) - least(50e0, {a} / 2000e0)) - least(150e0, {r} * 12e0))"
        )
    else:
        raw = (
            f"(((600e0 + least(50e0, CAST({n} AS DOUBLE) / 2e0)) - least(100e0, {a} / 1000e0))"
            f" - least(100e0, {r} * 10e0))"
        )
    return f"CAST(trunc(greatest(least({raw}, 850e0), 300e0)) AS BIGINT)"


def category_sql(score: str) -> str:
    return (
        f"(CASE WHEN {score} >= 750 THEN 'Low Risk' WHEN {score} >= 650 THEN 'Medium Risk' "
        f"ELSE 'High Risk' END)"
    )


def money_sum_sql(x: str) -> str:
    """Exact sum of doubles taken to 18 decimal places, as the Spark jobs sum money."""
    return f"CAST(sum(CAST({x} AS DECIMAL(31,18))) AS DOUBLE)"


def total_sum_sql(x: str) -> str:
    """Exact sum of customer totals, which may be larger than any one amount."""
    return f"CAST(sum(CAST({x} AS DECIMAL(38,12))) AS DOUBLE)"


def total_mean_sql(x: str) -> str:
    return f"({total_sum_sql(x)} / count(*))"


def weight_sql(a: str) -> str:
    return f"CAST(CAST({a} AS DECIMAL(20,6)) * 1000000 AS HUGEINT)"


_UNQUOTE = (
    "lambda f: CASE WHEN NOT starts_with(f, '\"') THEN f "
    f"WHEN regexp_matches(f, {sql_literal(CLOSED_FIELD_PATTERN)}) THEN "
    f"replace(regexp_extract(f, {sql_literal(CLOSED_FIELD_PATTERN)}, 1), '\"\"', '\"') || "
    f"regexp_extract(f, {sql_literal(CLOSED_FIELD_PATTERN)}, 2) "
    "ELSE replace(substr(f, 2), '\"\"', '\"') END"
)

# CTEs over loan_lines: fields, parsed (typed fields and header flag),
# classified (plus reject_reason and line_kind), valid (valid lines only).
CLASSIFIED_LINES_CTES = f"""
fields AS (
  SELECT source_file, line_no, value,
    CASE WHEN strpos(value, '"') = 0 THEN string_split(value, ',')
         ELSE list_transform(regexp_extract_all(value || ',', {sql_literal(FIELD_PATTERN)}, 1), {_UNQUOTE})
    END AS f
  FROM loan_lines
),
parsed AS (
  SELECT source_file, line_no, value, CAST(len(f) AS INTEGER) AS n_fields,
    coalesce(f[1] = 'loan_id', false) AS is_header,
    f[1] AS loan_id, f[2] AS customer_id,
    {_double('f[3]')} AS loan_amount,
    {_double('f[4]')} AS interest_rate,
    {_bigint('f[5]')} AS loan_term,
    {_date('f[6]')} AS issue_date
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN is_header THEN NULL
         ELSE {reject_reason_sql('loan_amount', 'interest_rate', 'loan_term', 'n_fields')} END AS reject_reason,
    CASE WHEN is_header THEN 'header'
         WHEN {reject_reason_sql('loan_amount', 'interest_rate', 'loan_term', 'n_fields')} IS NULL THEN 'valid'
         ELSE 'rejected' END AS line_kind
  FROM parsed
),
valid AS (
  SELECT source_file, line_no, loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date
  FROM classified WHERE line_kind = 'valid'
)"""


def scored_cte(name: str, source: str, model: str) -> str:
    """CTE ``name`` scoring the valid loans of ``source`` with ``model``."""
    a, r, n = "loan_amount", "interest_rate", "loan_term"
    repay = repayment_sql(a, r, n)
    return f"""{name} AS (
  SELECT *, {category_sql('credit_risk_score')} AS risk_category FROM (
    SELECT *, {repay} AS total_repayment,
      {repay} / CAST({n} AS DOUBLE) AS monthly_payment,
      ({repay} / CAST({n} AS DOUBLE)) / ({a} / 100e0) AS dti_ratio,
      {score_sql(model, a, r, n)} AS credit_risk_score
    FROM {source}))"""


def customers_cte(name: str, scored: str) -> str:
    """CTE ``name`` rolling ``scored`` loans up per customer (no timestamp column)."""
    return f"""{name} AS (
  SELECT customer_id, total_loans, total_repayments, total_monthly_payment,
    avg_risk_score, {category_sql('avg_risk_score')} AS overall_risk_category,
    low_risk_loans, medium_risk_loans, high_risk_loans,
    CASE WHEN total_loans > 0 THEN total_monthly_payment * 12e0 / total_loans ELSE 0e0 END AS debt_service_ratio,
    total_loans / (total_loans * 1.25e0) AS loan_to_value_ratio,
    loans, sum_w, sum_ws
  FROM (
    SELECT customer_id, {money_sum_sql('loan_amount')} AS total_loans,
      {money_sum_sql('total_repayment')} AS total_repayments,
      {money_sum_sql('monthly_payment')} AS total_monthly_payment,
      CAST(sum({weight_sql('loan_amount')} * credit_risk_score) // sum({weight_sql('loan_amount')}) AS BIGINT)
        AS avg_risk_score,
      sum({weight_sql('loan_amount')}) AS sum_w,
      sum({weight_sql('loan_amount')} * credit_risk_score) AS sum_ws,
      CAST(count_if(risk_category = 'Low Risk') AS BIGINT) AS low_risk_loans,
      CAST(count_if(risk_category = 'Medium Risk') AS BIGINT) AS medium_risk_loans,
      CAST(count_if(risk_category = 'High Risk') AS BIGINT) AS high_risk_loans,
      CAST(count(*) AS BIGINT) AS loans
    FROM {scored} GROUP BY customer_id))"""


def with_lines(*ctes: str) -> str:
    return "WITH " + ",\n".join((CLASSIFIED_LINES_CTES,) + ctes) + "\n"


RECORDS_CTES = f"""
records AS (
  SELECT loan_id, coalesce(customer_id, '') AS customer_id, customer_id AS raw_customer_id,
    loan_amount, interest_rate, loan_term, issue_date,
    {reject_reason_sql('loan_amount', 'interest_rate', 'loan_term')} AS reject_reason
  FROM loan_records
),
valid_records AS (
  SELECT loan_id, customer_id, loan_amount, interest_rate, loan_term, issue_date
  FROM records WHERE reject_reason IS NULL
)"""


def with_records(*ctes: str) -> str:
    return "WITH " + ",\n".join((RECORDS_CTES,) + ctes) + "\n"
