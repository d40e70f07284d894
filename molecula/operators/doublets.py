"""Finding barcodes that hold two cells.

Every called cell is joined with another one of its sample to an artificial
doublet. Where artificial doublets are much denser than called cells, a called
cell is most likely a doublet itself. Densities come from approximate
neighbours: several random partitions cut each sample into small regions, and a
cell's neighbours are the points in its regions. That is counting by region, so
cells are compared with a fixed number of others, and no task holds a sample.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molecula.operators.analysis import SAMPLE_GROUP, analyze
from molecula.operators.ranking import positions_within
from molecula.operators.reuse import materialize

PARTITIONS = 16
# Points in a region, and most regions of a partition; beyond that many, regions hold more points.
REGION, REGIONS = 8, 256
# Points of a sample that regions are built around, and points that one task places at a time.
CANDIDATES, CHUNK = 4096, 20_000
# Doublets expected for every thousand cells in a sample, as a share of its cells.
RATE_PER_THOUSAND = 0.008


def artificial_doublets(counts: DataFrame) -> DataFrame:
    """The matrix of pairs of cells: each cell with the one after it in a random order of its sample.

    A pair is named by its first cell. Samples of one cell have none.
    """
    cells = counts.select(*SAMPLE_GROUP, "barcode").distinct()
    placed = materialize(positions_within(cells, SAMPLE_GROUP, [F.xxhash64("barcode"), F.col("barcode")]))
    sizes = placed.groupBy(*SAMPLE_GROUP).agg(F.max("pos").alias("n")).where("n > 1")
    after = placed.select(*SAMPLE_GROUP, F.col("barcode").alias("second"), F.col("pos").alias("next"))
    pairs = (placed.join(sizes, SAMPLE_GROUP).withColumn("next", F.col("pos") % F.col("n") + 1)
             .join(after, [*SAMPLE_GROUP, "next"]))
    members = pairs.select(*SAMPLE_GROUP, F.col("barcode").alias("pair"), F.explode(F.array("barcode", "second")).alias("barcode"))
    return (counts.join(members, [*SAMPLE_GROUP, "barcode"])
            .groupBy(*SAMPLE_GROUP, F.col("pair").alias("barcode"), "gene_id").agg(F.sum("umi_count").alias("umi_count")))


def _regions(points: DataFrame, seed: int) -> DataFrame:
    """(run_id, sample, barcode, artificial, part, region): where each point lies in every partition.

    A partition chooses some of a sample's points at random, and each point
    belongs to the nearest of them. A sample's points are dealt to chunks,
    which all get the same candidates.
    """
    sizes = points.groupBy(*SAMPLE_GROUP).agg(F.count("*").alias("n"))
    order = Window.partitionBy(*SAMPLE_GROUP).orderBy(F.xxhash64("barcode", "artificial", F.lit(seed)), "barcode", "artificial")
    chunks = F.ceil(F.col("n") / CHUNK)
    candidates = materialize(
        points.withColumn("place", F.row_number().over(order)).where(F.col("place") <= CANDIDATES)
        .join(sizes, SAMPLE_GROUP)
        .select(*SAMPLE_GROUP, F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("chunk"), "place", "n", "pcs"))
    dealt = points.join(sizes, SAMPLE_GROUP).select(*SAMPLE_GROUP, F.pmod(F.xxhash64("barcode"), chunks).alias("chunk"), "barcode", "artificial", "pcs")

    def place(own: pd.DataFrame, pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values("place")
        at, chosen_from, draw = np.stack(own["pcs"]), np.stack(pool["pcs"]), np.random.default_rng(seed)
        k, out = int(max(1, min(REGIONS, pool["n"].iloc[0] // REGION))), []
        for part in range(PARTITIONS):
            chosen = chosen_from[draw.choice(len(chosen_from), k, replace=False)]
            nearest = np.argmin((chosen ** 2).sum(axis=1) - 2 * at @ chosen.T, axis=1)
            out.append(own.drop(columns=["pcs", "chunk"]).assign(part=part, region=nearest))
        return pd.concat(out)

    key = [*SAMPLE_GROUP, "chunk"]
    return dealt.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(
        place, "run_id long, sample string, barcode string, artificial boolean, part int, region int")


def detect_doublets(filtered: DataFrame, rate_per_thousand: float = RATE_PER_THOUSAND, seed: int = 42, **params) -> DataFrame:
    """How likely each called cell is a doublet.

    filtered: the matrix of called cells. Doublets of two cells of one kind
    look like single cells and are not found. `params` go to `analyze`.

    Returns run_id, sample, barcode, neighbours and artificial_neighbours
    (called cells and artificial doublets in its regions, itself left out,
    over all partitions), probability and is_doublet (probability of one half
    or more). The probability is the sample's expected share of doublets times
    the ratio of both densities, 1 at most; the expected share grows with the
    number of cells loaded, by `rate_per_thousand`. A sample's only cell is
    no doublet.
    """
    counts = materialize(filtered.select(*SAMPLE_GROUP, "barcode", "gene_id", "umi_count"))
    named = lambda m, kind: m.withColumn("barcode", F.concat(F.lit(kind), "barcode"))
    _, pcs = analyze(named(counts, "c").unionByName(named(artificial_doublets(counts), "a")), SAMPLE_GROUP, "barcode", **params)
    points = materialize(pcs.select(*SAMPLE_GROUP, F.substring("barcode", 2, 1 << 30).alias("barcode"),
                                    F.startswith("barcode", F.lit("a")).alias("artificial"), "pcs"))
    placed = materialize(_regions(points, seed))
    region = [*SAMPLE_GROUP, "part", "region"]
    held = placed.groupBy(*region).agg(F.count_if(~F.col("artificial")).alias("real"), F.count_if("artificial").alias("made"))
    near = (placed.where("not artificial").join(held, region).groupBy(*SAMPLE_GROUP, "barcode")
            .agg((F.sum("real") - PARTITIONS).alias("neighbours"), F.sum("made").alias("artificial_neighbours")))
    sizes = points.where("not artificial").groupBy(*SAMPLE_GROUP).agg(F.count("*").alias("n"))
    expected = F.least(F.lit(1.0), F.col("n") / 1000 * rate_per_thousand)
    likely = F.least(F.lit(1.0), expected * F.col("artificial_neighbours") / F.greatest("neighbours", F.lit(1)))
    return (near.join(sizes, SAMPLE_GROUP).withColumn("probability", likely)
            .select(*SAMPLE_GROUP, "barcode", "neighbours", "artificial_neighbours", "probability",
                    (F.col("probability") >= 0.5).alias("is_doublet")))
