"""How each producer's monthly loads shift in loan terms and scores.

Every load is summed up by a quantile sketch per measure.  Sketches merge, so
partial ones come from all tasks, and a load of any size is a few kilobytes
afterwards; comparing two loads never touches their loans again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.scoring import ScoringModel

# Size parameter of the sketches; the rank error of a share is about 0.3 percent.
ACCURACY = 800
# Loads are compared at so many quantiles of each of the two.
STEPS = 200


def load_start(arrived_at: Column) -> Column:
    """First day of the UTC month in which a file arrived, whatever the session's time zone."""
    day = F.floor(F.unix_micros(arrived_at) / 86_400_000_000).cast("int")
    return F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), day), "month")


def load_sketches(valid: DataFrame, manifest: DataFrame, models: list[ScoringModel]) -> DataFrame:
    """One quantile sketch per producer, month of arrival and measure, with the number of loans in it."""
    files = manifest.select("source_file", "producer", load_start(F.col("arrived_at")).alias("load_start"))
    terms = ("loan_amount", "interest_rate", "loan_term")
    values = {t: F.col(t) for t in terms} | {f"{m.name}_score": m.score(*map(F.col, terms)) for m in models}
    measures = F.array(*[F.struct(F.lit(n).alias("measure"), v.cast("double").alias("value")) for n, v in values.items()])
    rows = valid.join(files, "source_file").select("load_start", "producer", F.inline(measures))
    return rows.groupBy("load_start", "producer", "measure").agg(
        F.count("*").alias("loans"), F.kll_sketch_agg_double("value", F.lit(ACCURACY)).alias("sketch")
    )


def drift(sketches: DataFrame) -> DataFrame:
    """Percentiles of each load, and how far its distribution lies from that of the producer's load before.

    ``drift`` is the largest difference between the shares of loans up to a value,
    looked up at the quantiles of both loads; null for a producer's first load.
    """
    before = F.lag("sketch").over(Window.partitionBy("producer", "measure").orderBy("load_start"))
    shares = F.array(*[F.lit(i / STEPS) for i in range(STEPS + 1)])
    values = sketches.withColumn("before", before).select(
        *("load_start", "producer", "measure", "loans"),
        F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias("p"),
        F.kll_sketch_get_quantile_double("sketch", shares).alias("now"),
        F.kll_sketch_get_quantile_double("before", shares).alias("then"),
    )

    def share_up_to(quantiles: str, value: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= value)) / (STEPS + 1)

    apart = F.transform(F.array_distinct(F.concat("now", "then")), lambda v: F.abs(share_up_to("now", v) - share_up_to("then", v)))
    return values.select(
        *("load_start", "producer", "measure", "loans"),
        *[F.col("p")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))],
        F.array_max(apart).alias("drift"),
    )
