"""Mixes documents to target shares of several properties at once."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.batches import saved, sized
from cadenza.session import new_work_dir

LOG = logging.getLogger(__name__)


def stored(df: DataFrame) -> DataFrame:
    """``df`` from new files. Unlike a checkpoint these have a size of their own, where estimates multiply with each join of a loop."""
    path = new_work_dir(df.sparkSession, "mixing")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


Target = float | Mapping[str, float]  # the power of a value's present share, or the wanted share of each value


def wanted_parts(targets: Mapping[str, Target]) -> Column:
    """How much is wanted of each row's value, in a unit of its property's own."""
    parts = F.lit(0.0)
    for name, target in targets.items():
        if isinstance(target, Mapping):
            shares = F.create_map(*(F.lit(x) for value, share in target.items() for x in (value, float(share))))
            part = F.coalesce(F.try_element_at(shares, F.col("value")), F.lit(0.0))
        else:
            part = F.pow("tokens", F.lit(float(target)))
        parts = F.when(F.col("property") == name, part).otherwise(parts)
    return parts


def property_goals(cells: DataFrame, temper: Mapping[str, Target], size: float | None, run_out: float = 0.01) -> tuple[DataFrame, float]:
    """The tokens wanted of each value (``property``, ``value``, ``goal`` and whether that is ``all``), and their sum.

    No value has a goal over the ``tokens`` it has; what it lacks is spread over the others of its property
    by their targets. Without a ``size``, the sample is as large as it can be while the values that
    run out have at most the share ``run_out`` of all tokens, so a tiny one can't make it small.
    """
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("property"), F.col(c).alias("value")) for c in temper))).alias("v")
    sums = saved(cells.select(named, "tokens").groupBy("v").agg(F.sum("tokens").alias("tokens")).select("v.*", "tokens"))

    def by_property(numbers: Mapping[str, float]) -> Column:
        return F.element_at(F.create_map(*(F.lit(x) for c in temper for x in (c, float(numbers[c])))), F.col("property"))

    raised = wanted_parts(temper)
    scales = {r[0]: r[1] for r in sums.groupBy("property").agg(F.sum(raised)).collect()}
    if not all(scales.values()):
        raise ValueError("a property has none of the values with a stated share")
    if not scales:
        return sums.select("property", "value", F.col("tokens").alias("goal"), F.lit(True).alias("all")), 0.0
    sums = sums.withColumn("target", raised / by_property(scales))
    total = sums.where(F.col("property") == next(iter(temper))).agg(F.sum("tokens")).first()[0]
    if size is None:
        limit = F.col("tokens") / F.col("target")  # the size at which a value runs out
        steps = sums.where("target > 0").groupBy("property", F.floor(F.log(limit) * 64).alias("step")).agg(F.min(limit), F.sum("tokens")).collect()
        size, gone = total, dict.fromkeys(temper, 0.0)
        for name, _, least, tokens in sorted(steps):
            if gone[name] <= run_out * total < gone[name] + tokens:
                size = min(size, least)
            gone[name] += tokens
    size = min(size, total)
    factors, spent = dict.fromkeys(temper, size), None
    while True:
        empty = F.col("tokens") <= F.col("target") * by_property(factors) * (1 + 1e-12)
        found = {r[0]: r[1:] for r in sums.groupBy("property").agg(
            F.sum(F.when(empty, F.col("tokens")).otherwise(0.0)), F.sum(F.when(empty, 0.0).otherwise(F.col("target"))),
            F.count_if(empty)).collect()}
        if spent == (spent := {c: n for c, (_, _, n) in found.items()}):
            break
        factors = {c: max(factors[c], (size - used) / rest) if rest > 0 else factors[c] for c, (used, rest, _) in found.items()}
    return sums.select("property", "value", F.when(empty, F.col("tokens")).otherwise(F.col("target") * by_property(factors)).alias("goal"),
                       empty.alias("all")), size


def rake(cells: DataFrame, goals: Mapping[str, DataFrame], rate: float, rounds: int = 50, tolerance: float = 1e-4) -> tuple[DataFrame, int]:
    """``cells`` with the ``probability`` at which the tokens of each value sum up to its goal, and the rounds it took.

    Iterative proportional fitting with probabilities of at most 1: each round takes the properties in
    turn, sums the cells by value and scales those that are still under 1. ``goals`` has for
    each property its values, their ``goal`` and whether ``all`` of the value is wanted. It ends when a round
    moves at most the share ``tolerance`` of the sample's tokens. Where empty or full cells make the goals
    impossible, the last round's table is returned. ``rate`` is the first guess.

    Goals are joined to the cells once. The joins in the loop are sorted merges: broadcasts for the many small
    steps would fill the driver's memory, and a property with very many values can't be broadcast at all.
    """
    tokens, part = F.col("tokens"), F.least(F.col("rate"), F.lit(1.0))
    cells = cells.withColumn("rate", F.lit(rate))
    for name, goal in goals.items():
        cells = cells.join(goal.select(name, F.col("goal").alias(f"goal of {name}"), "all").hint("merge"), name).withColumn(
            "rate", F.when(F.col("all"), float("inf")).otherwise(F.col("rate"))).drop("all")
    cells, done = stored(cells), 0
    for done in range(1, rounds + 1):
        after = cells.withColumn("before", part)
        for name in goals:
            full, free, wanted = F.col("full"), F.col("free"), F.col("wanted")
            # A Newton step; it can't be taken where the full cells alone are too many.
            factor = F.when((free > 0) & (wanted > full), (wanted - full) / free).otherwise(wanted / (full + free))
            sums = after.groupBy(name).agg(F.sum(F.when(F.col("rate") >= 1, tokens).otherwise(0.0)).alias("full"),
                                           F.sum(F.when(F.col("rate") < 1, tokens * F.col("rate")).otherwise(0.0)).alias("free"),
                                           F.first(f"goal of {name}").alias("wanted"))
            factors = sums.select(name, F.when(full + free > 0, factor).otherwise(0.0).alias("factor"))
            after = after.join(factors.hint("merge"), name).withColumn("rate", F.col("rate") * F.col("factor")).drop("factor")
        after = stored(after)
        moved, total = after.agg(F.sum(tokens * F.abs(part - F.col("before"))), F.sum(tokens * part)).first()
        cells = after.drop("before")
        if not moved or moved <= tolerance * total:
            break
    return cells.withColumn("probability", part).drop("rate", *(f"goal of {name}" for name in goals)), done


def sampling_rates(cells: DataFrame, temper: Mapping[str, Target], size: float | None = None) -> DataFrame:
    """A row for each combination of the properties in ``temper`` that has ``tokens``, with its ``weight`` and ``probability``.

    The target share of a value is its share of all tokens to the power in ``temper``, scaled
    to a sum of 1: 1 keeps the shares and 0 makes all values equal. In place of a power, ``temper`` may
    state the share of each value; values without one aren't drawn. ``size`` is the wanted number
    of tokens (see ``property_goals``). ``weight`` is the share in the sample over the actual share.
    """
    cells = saved(cells.where("tokens > 0").withColumn("tokens", F.col("tokens").cast("double")))
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    goals, size = property_goals(cells, temper, size)
    parts = {c: goals.where(F.col("property") == c).select(F.col("value").alias(c), "goal", "all") for c in temper}
    rates, rounds = rake(cells, parts, size / total)
    LOG.info("target shares met after %d rounds", rounds)
    return rates.select(*temper, (F.col("probability") * F.lit(total / (size or 1.0))).alias("weight"), "probability")


def mix(docs: DataFrame, properties: Mapping[str, tuple[Column, Target]], tokens: Column, id_col: str = "doc_id",
        seed: int = 7, size: float | None = None) -> DataFrame:
    """A sample of ``docs`` whose tokens have the target shares of all ``properties`` at once.

    ``properties`` maps a name to a column and its target, a power or stated shares (see ``sampling_rates``),
    ``tokens`` counts a document's tokens, and ``size`` is the wanted sum of them. Every document
    is drawn by itself with the probability of its combination, from a hash of its id and
    ``seed``, so a task that runs again draws the same ones. Returns the columns of ``docs`` and the struct ``mixing``: the
    properties, ``tokens``, ``weight`` and ``probability``. A null property is a value of its own,
    shown as ''. Repeated rows are drawn together; rows with a null id are drawn by their other values. Documents without tokens aren't drawn if their combination has none at all.
    """
    values = {name: F.coalesce(column.cast("string"), F.lit("")) for name, (column, _) in properties.items()}
    temper = {name: power for name, (_, power) in properties.items()}
    cells = saved(docs.select(*(v.alias(name) for name, v in values.items()), tokens.alias("tokens"))
                  .groupBy(*values).agg(F.sum("tokens").alias("tokens")))
    rates = saved(sampling_rates(cells, temper, size))
    marked = docs.withColumn("mixing", F.struct(*(v.alias(name) for name, v in values.items()), tokens.cast("long").alias("tokens")))
    rates = rates.select(F.struct(*temper).alias("mixing_cell"), F.struct("weight", "probability").alias("mixing_rate"))
    cell = F.struct(*(F.col(f"mixing.{name}").alias(name) for name in temper))
    hashed = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), F.to_json(F.struct(*docs.columns)))).otherwise(
        F.xxhash64(F.lit(seed), F.col(id_col)))
    draw = F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))
    drawn = marked.join(sized(rates), cell == F.col("mixing_cell")).where(draw < F.col("mixing_rate.probability"))
    mixing = F.struct("mixing.*", "mixing_rate.*").alias("mixing")
    return drawn.select(*(c for c in docs.columns if c != "mixing"), mixing)
