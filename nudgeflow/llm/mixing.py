"""Mix sources to target weights by raking.

Iterative proportional fitting scales the token weight of every combination of
source, language and topic until the sums per source, per language and per topic
meet their targets. No combination gets more weight than the tokens it holds can
fill, and targets that no sample of the wanted size can reach are lowered first.
Documents are then sampled with probabilities calibrated so that the expected
sample has these weights and the wanted size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nudgeflow.llm.storage import broadcast_if_small, stored, table

MARGINS = ["source", "lang", "topic"]
ROUNDS = 12
#: Without given targets, a margin's share is raised to this power: large ones shrink, small ones grow.
TEMPERATURE = 0.7
#: Share of all tokens that the sample holds.
SAMPLE_SHARE = 0.75
BYTES_PER_TOKEN = 4
#: Up to this many combinations are raked in one task; more are spread over the cluster.
LOCAL_CELLS = 200_000
UNKNOWN = "unknown"


def text_form(text: Column) -> Column:
    """A stand-in topic where documents carry none: the form of the text."""
    return (
        F.when(text.contains(" | "), "table")
        .when(F.length(text) >= 8_000, "long read")
        .when(F.length(text) >= 500, "article")
        .otherwise("note")
    )


def _keys(topic: Column) -> list[Column]:
    """The margins of a document; null is a value of its own."""
    return [
        F.coalesce(column.cast("string"), F.lit(UNKNOWN)).alias(name)
        for name, column in zip(MARGINS, (F.col("source"), F.col("lang"), topic))
    ]


def _scaled(cells: DataFrame, goal: Column, *by: str) -> DataFrame:
    """Scale each group's ``weight`` so that it sums to ``goal`` when capped at ``bound``.

    A group that cannot reach its goal fills all its bounds.
    The weights themselves stay uncapped: a cell that is full now may have room
    once other margins have been scaled.
    """
    group = Window.partitionBy(*by)
    names = [name for name in MARGINS if name in cells.columns]
    # Suppose that all cells before one, in falling order of ratio, are full. The
    # factor that this leaves for the others is greatest at the first that is not full.
    full = group.orderBy(F.desc("ratio"), *names).rowsBetween(Window.unboundedPreceding, -1)
    rest = group.orderBy("ratio", *map(F.desc, names)).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("ratio", F.coalesce(F.try_divide("weight", "bound"), F.lit(0.0)))
    room = goal - F.coalesce(F.sum("bound").over(full), F.lit(0.0))
    cells = cells.withColumn("factor", F.try_divide(room, F.sum("weight").over(rest)))
    factor = F.coalesce(F.max("factor").over(group), F.lit(0.0))
    return cells.withColumn("weight", F.col("weight") * factor).drop("ratio", "factor")


def rake(
    cells: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    sample_share: float = 0.0,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Add ``weight``, the raked share of the sample, to cells with margins and ``tokens``.

    ``targets`` maps a margin to the wanted weights of its values, on any
    scale; values it leaves out get none. Margins without targets are tempered.
    The wanted shares come back as ``source_target`` and so on. Those that a
    sample of ``sample_share`` of all tokens cannot reach are lowered to what it
    can, and the others of the margin share the difference. Where targets
    contradict each other, the last margin is met exactly.
    """
    columns, wanted_all = cells.columns, F.lit(True)
    for name in MARGINS:
        given = (targets or {}).get(name)
        if given:
            wanted = F.create_map(*[F.lit(x) for value, share in given.items() for x in (value, float(share))])
            goal = F.coalesce(F.try_element_at(wanted, F.col(name)), F.lit(0.0))
        else:
            goal = F.pow(F.sum("tokens").over(Window.partitionBy(name)), F.lit(TEMPERATURE))
        cells = cells.withColumn(f"{name}_goal", goal)
        wanted_all = wanted_all & (F.col(f"{name}_goal") > 0)
    everything = Window.partitionBy()
    held = F.try_divide(F.col("tokens"), F.sum("tokens").over(everything) * max(sample_share, 1e-9))
    cells = cells.withColumn("bound", F.when(wanted_all, F.coalesce(held, F.lit(0.0))).otherwise(0.0))
    cells = stored(cells.withColumn("size", F.least(F.lit(1.0), F.sum("bound").over(everything))), "mixing")
    few = cells.count() <= LOCAL_CELLS
    for name in MARGINS:
        values = cells.groupBy(name).agg(
            F.first(f"{name}_goal").alias("weight"), F.sum("bound").alias("bound"), F.first("size").alias("size")
        )
        share = F.coalesce(F.try_divide("weight", F.sum("weight").over(everything)), F.lit(0.0))
        values = _scaled(values.withColumn(f"{name}_target", share), F.col("size"))
        reached = F.least("weight", "bound").alias(f"{name}_goal")
        cells = cells.drop(f"{name}_goal").join(values.select(name, f"{name}_target", reached), name)
    cells = cells.withColumn("weight", F.when(F.col("bound") > 0, F.col("tokens").cast("double")).otherwise(0.0))
    for done in range(rounds):
        if done % 2 == 0:  # keeps the plan short
            cells = stored(cells, "mixing")
            cells = cells.coalesce(1) if few else cells
        for name in MARGINS:
            cells = _scaled(cells, F.col(f"{name}_goal"), name)
    cells = cells.withColumn("weight", F.least("weight", "bound"))
    cells = cells.withColumn("weight", F.coalesce(F.try_divide("weight", F.sum("weight").over(everything)), F.lit(0.0)))
    return cells.select(*columns, "weight", *[f"{name}_target" for name in MARGINS])


def calibrate(cells: DataFrame, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Add the ``probability`` with which each document of a cell is sampled.

    Probabilities follow ``weight`` per token, capped at 1, and are scaled so
    that the expected sample holds ``sample_share`` of all tokens (or all that
    has any weight, if that is less).
    """
    drawn = cells.withColumns({"raked": F.col("weight"), "bound": F.col("tokens").cast("double")})
    drawn = _scaled(drawn, sample_share * F.sum("tokens").over(Window.partitionBy()))
    probability = F.coalesce(F.try_divide(F.least("weight", "bound"), F.col("tokens")), F.lit(0.0))
    return drawn.withColumn("probability", probability).withColumn("weight", F.col("raked")).drop("raked", "bound")


def with_shares(cells: DataFrame) -> DataFrame:
    """Add the share of the expected sample that each margin's value gets, as ``source_share`` and so on."""
    drawn = F.col("tokens") * F.col("probability")
    whole = F.sum(drawn).over(Window.partitionBy())
    shares = {f"{name}_share": F.try_divide(F.sum(drawn).over(Window.partitionBy(name)), whole) for name in MARGINS}
    return cells.withColumns({name: F.coalesce(share, F.lit(0.0)) for name, share in shares.items()})


def mixed(documents: DataFrame, topic: Column | None = None, targets=None, sample_share: float = SAMPLE_SHARE) -> DataFrame:
    """Each document's margins, ``n_tokens``, ``weight``, ``probability`` and whether it is ``sampled``.

    Beside each margin's target stands the share that the expected sample gives it.
    All input columns come back inside the struct ``row``. The draw is a hash of
    ``doc_id``: repeatable, and equal for rows that repeat an id. Tokens are
    estimated from the text's bytes; a null text has none.
    """
    topic = text_form(F.col("text")) if topic is None else topic
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN).alias("n_tokens")
    rows = documents.select(F.struct("*").alias("row"), *_keys(topic), tokens)
    cells = documents.select(*_keys(topic), tokens).groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens"))
    raked = with_shares(calibrate(rake(stored(cells, "mixing"), targets, sample_share), sample_share))
    raked = broadcast_if_small(stored(raked.drop("tokens"), "mixing"))
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit("mixing")), F.lit(1 << 40)) / float(1 << 40)
    return rows.join(raked, MARGINS).withColumn("sampled", draw < F.col("probability"))


def document_mix(spark, folder: str) -> DataFrame:
    """Weight, sampling probability and draw of every document, with its margins' targets and achieved shares."""
    found = mixed(table(spark, folder, "documents"))
    shares = [f"{name}_{kind}" for name in MARGINS for kind in ("target", "share")]
    return found.select("row.doc_id", *MARGINS, "n_tokens", "weight", "probability", "sampled", *shares)


def sample_mix(spark, documents: DataFrame, folder: str) -> DataFrame:
    """The sampled documents, columns unchanged."""
    return mixed(documents).filter("sampled").select("row.*")
