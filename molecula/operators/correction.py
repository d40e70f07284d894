"""Repairing single-base sequencing errors in barcodes and UMIs.

Two sequences one substitution apart agree everywhere except one position.
Each sequence is expanded into its L masked forms (position i replaced by a
marker); sequences sharing a masked form are neighbours. A masked group can
hold at most one sequence per base at the masked position, so every group
has at most five members: the neighbour search is a bounded aggregation,
never an all-pairs comparison. Neighbours also share the half without the
differing position. So a sequence is shuffled twice, once by either half, and
its masked forms are made where they are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molecula.operators.components import components
from molecula.operators.demux import assigned_reads
from molecula.operators.matrix import MATRIX_KEYS
from molecula.operators.reuse import discard, materialize
from molecula.operators.spread import gathered

_MASK = "\u0000"


def _masked(seq: str) -> tuple[F.Column, F.Column]:
    """(position, masked sequence) for every position, as an exploded pair."""
    positions = F.sequence(F.lit(1), F.greatest(F.length(seq), F.lit(1)))
    masked = F.transform(positions, lambda i: F.struct(
        i.alias("pos"),
        F.concat(F.substring(F.col(seq), F.lit(1), i - 1), F.lit(_MASK),
                 F.substring(F.col(seq), i + 1, F.length(seq))).alias("key")))
    return masked


def _neighbour_groups(items: DataFrame, keys: list[str], seq: str, weight: str) -> DataFrame:
    """(keys…, members): the sequences that differ in one same position, as structs of weight and sequence."""
    middle = F.floor(F.length(seq) / 2).cast("int")
    shared = F.when(F.col("_front"), F.substring(seq, F.lit(1), middle)).otherwise(F.substring(seq, middle + 1, F.length(seq)))
    placed = (items.select(*keys, weight, seq, F.explode(F.array(F.lit(True), F.lit(False))).alias("_front"))
              .withColumn("_half", shared).repartition(*keys, "_front", "_half"))
    others = F.filter(_masked(seq), lambda m: (m["pos"] > middle) == F.col("_front"))
    expanded = placed.select(*keys, "_front", "_half", F.struct(weight, seq).alias("_own"), F.explode(others).alias("_m"))
    return (expanded.groupBy(*keys, "_front", "_half", F.col("_m.pos").alias("_pos"), F.col("_m.key").alias("_key"))
                    .agg(F.collect_list("_own").alias("members"))
                    .where(F.size("members") > 1))


def _neighbour_parent(items: DataFrame, keys: list[str], seq: str, weight: str, accept) -> DataFrame:
    """For each item, the heaviest one-substitution neighbour that `accept`s it.

    `items` has one row per (keys…, seq) with a `weight`. Returns
    (keys…, seq, parent, parent_weight), parent null when no neighbour
    qualifies. Ties in weight go to the larger sequence, so two equal
    neighbours never adopt each other.
    """
    linked = (_neighbour_groups(items, keys, seq, weight)
              .select(*keys, F.array_max("members").alias("_best"), F.explode("members").alias("_own"))
              .where(F.col(f"_best.{seq}") != F.col(f"_own.{seq}")))
    ok = accept(F.col(f"_best.{weight}"), F.col(f"_own.{weight}"))
    candidates = (linked.where(ok)
                  .groupBy(*keys, F.col(f"_own.{seq}").alias(seq))
                  .agg(F.max("_best").alias("_p")))
    return (items.join(candidates, [*keys, seq], "left")
                 .select(*keys, seq, weight,
                         F.col(f"_p.{seq}").alias("parent"),
                         F.col(f"_p.{weight}").alias("parent_weight")))


# A barcode is moved to a neighbour holding at least this many times its reads.
BARCODE_RATIO = 10
BARCODE_KEYS = ["run_id", "sample", "barcode"]


def reads_per_umi(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Distinct reads per run, sample, barcode, gene (null: none) and UMI.

    Copies of a read have its barcode, so one shuffle brings together both them and the reads of a UMI.
    """
    assigned = assigned_reads(reads, sheet).select("run_id", "read_id", "sample", "barcode", "gene_id", "umi")
    return (gathered(assigned, reads.count(), "run_id", "barcode").distinct()
            .groupBy(*MATRIX_KEYS, "umi").agg(F.count(F.lit(1)).alias("reads")))


def _moving(supporters: DataFrame) -> DataFrame:
    """(run_id, sample, barcode, moves) for all barcodes with supporters.

    A barcode moves if one of its supporters stays, and stays if all of them
    move. A supporter has many times the reads, so barcodes settle from the
    heaviest down: the number of passes grows with the logarithm of the reads.
    """
    state = materialize(supporters.select(*BARCODE_KEYS, F.lit(None).cast("boolean").alias("moves")).distinct())
    while not state.where("moves is null").isEmpty():
        above = state.select("run_id", "sample", F.col("barcode").alias("supporter"), F.lit(True).alias("supported"), "moves")
        moved = F.when(F.col("supported"), F.col("moves")).otherwise(F.lit(False))
        settled = (supporters.join(above, ["run_id", "sample", "supporter"], "left").groupBy(*BARCODE_KEYS)
                   .agg(F.when(F.count_if(~moved) > 0, F.lit(True)).when(F.count_if(moved) == F.count("*"), F.lit(False)).alias("moves")))
        before, state = state, materialize(settled)
        discard(before)
    return state


def correct_barcodes(support: DataFrame, ratio: int = BARCODE_RATIO) -> DataFrame:
    """The barcode that each barcode belongs to, none of which moves itself.

    support: run_id, sample, barcode, reads. A supporter of a barcode is one
    of the same sample and length that differs in one position and has
    `ratio` times its reads or more. A barcode moves to the supporter with the
    most reads among those that stay (ties: the smallest); without any it
    stays. Returns the columns of `support` and corrected_barcode.
    """
    keys = ["run_id", "sample"]
    lighter = lambda own: lambda m: m["reads"] >= ratio * own["reads"]
    found = (_neighbour_groups(support, keys, "barcode", "reads")
             .select(*keys, F.explode(F.transform("members", lambda own: F.struct(
                 own["barcode"].alias("barcode"), F.filter("members", lighter(own)).alias("above")))).alias("own"), "members")
             .select(*keys, "own.barcode", F.explode("own.above").alias("above"))
             .select(*keys, "barcode", F.col("above.barcode").alias("supporter"), F.col("above.reads").alias("supporter_reads")))
    supporters = materialize(found)
    moving = _moving(supporters).where("moves").select(*keys, F.col("barcode").alias("supporter"))
    targets = (supporters.join(moving, [*keys, "supporter"], "left_anti").groupBy(*BARCODE_KEYS)
               .agg(F.min(F.struct(-F.col("supporter_reads"), "supporter"))["supporter"].alias("target")))
    return support.join(targets, BARCODE_KEYS, "left").select(
        *BARCODE_KEYS, "reads", F.coalesce("target", "barcode").alias("corrected_barcode"))


def _barcode_support(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    return materialize(assigned_reads(reads, sheet).select(*BARCODE_KEYS, "read_id").distinct()
                       .groupBy(*BARCODE_KEYS).agg(F.count(F.lit(1)).alias("reads")))


def corrected_barcodes(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """`correct_barcodes` for every barcode with an assigned read, mapped to a gene or not."""
    return correct_barcodes(_barcode_support(reads, sheet))


def barcode_correction(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """As `corrected_barcodes`, with a column `corrected` that tells which barcodes moved."""
    return corrected_barcodes(reads, sheet).withColumn("corrected", F.col("barcode") != F.col("corrected_barcode"))


def merge_umis(umis: DataFrame) -> DataFrame:
    """Molecules per run, sample, barcode and gene after merging UMIs that are errors of one another.

    umis: run_id, sample, barcode, gene_id, umi, reads. A UMI with m reads
    absorbs one with n that differs in one position if m >= 2n - 1, and what
    that one absorbs. umi_count is the smallest number of UMIs that absorb all
    others. Two UMIs absorb each other only if both have one read, so each
    connected group of such UMIs counts as one, and nothing else forms circles.

    Returns run_id, sample, barcode, gene_id, raw_umis, umi_count.
    """
    whole = Window.partitionBy(*MATRIX_KEYS)
    counted = materialize(umis.withColumn("raw_umis", F.count(F.lit(1)).over(whole))
                          .withColumn("leads", F.row_number().over(whole.orderBy("umi")) == 1))
    heavier = lambda own: lambda m: (m["umi"] != own["umi"]) & (m["reads"] > 1) & (m["reads"] >= 2 * own["reads"] - 1)
    singles = F.array_min(F.transform(F.filter("members", lambda m: m["reads"] == 1), lambda m: m["umi"]))
    near = materialize(_neighbour_groups(counted.where("raw_umis > 1"), MATRIX_KEYS, "umi", "reads").select(*MATRIX_KEYS, F.explode(F.transform(
        "members", lambda own: F.struct(own["umi"].alias("umi"), F.exists("members", heavier(own)).alias("absorbed"),
                                        F.when(own["reads"] == 1, singles).alias("twin")))).alias("own")).select(*MATRIX_KEYS, "own.*"))
    node = lambda umi: F.struct(*MATRIX_KEYS, F.col(umi).alias("umi"))
    twins = components(near.where("twin != umi").select(node("umi").alias("a"), node("twin").alias("b")))
    groups = (near.groupBy(*MATRIX_KEYS, "umi").agg(F.max("absorbed").alias("absorbed"))
              .join(twins.select("node.*", F.col("component.umi").alias("first")), [*MATRIX_KEYS, "umi"], "left")
              .groupBy(*MATRIX_KEYS, F.coalesce("first", "umi").alias("umi"))
              .agg(F.count(F.lit(1)).alias("umis"), F.max("absorbed").alias("absorbed")))
    # UMIs without neighbours are molecules of their own.
    merged = groups.groupBy(*MATRIX_KEYS).agg(F.sum(F.col("umis") - F.when(F.col("absorbed"), 0).otherwise(1)).alias("merged"))
    totals = counted.where("leads").select(*MATRIX_KEYS, "raw_umis")
    return (totals.where("raw_umis > 1").join(merged, MATRIX_KEYS, "left")
            .select(*MATRIX_KEYS, "raw_umis", (F.col("raw_umis") - F.coalesce("merged", F.lit(0))).alias("umi_count"))
            .unionByName(totals.where("raw_umis = 1").withColumn("umi_count", F.col("raw_umis"))))


def merged_umis(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """`merge_umis` for all assigned reads with a gene, barcodes as written."""
    return merge_umis(reads_per_umi(reads, sheet).where("gene_id is not null"))


def corrected_matrix(reads: DataFrame, sheet: DataFrame, share: int = 80) -> DataFrame:
    """Gene-by-cell counts with barcodes repaired, leaked molecules removed and UMIs merged.

    After barcodes are corrected, reads of one run with the same barcode, UMI
    and gene are one molecule. If they lie in several samples, it leaked
    between the libraries: only a sample that holds `share` percent of the
    reads or more keeps its own. UMIs are merged last, among the reads left.
    """
    per_umi = materialize(reads_per_umi(reads, sheet))
    barcodes = correct_barcodes(materialize(per_umi.groupBy(*BARCODE_KEYS).agg(F.sum("reads").alias("reads"))))
    moved = barcodes.where("barcode != corrected_barcode").select(*BARCODE_KEYS, "corrected_barcode")
    mapped = (per_umi.where("gene_id is not null").join(moved, BARCODE_KEYS, "left")
              .withColumn("barcode", F.coalesce("corrected_barcode", "barcode")))
    repaired = (gathered(mapped, per_umi.count(), "run_id", "barcode", "gene_id")
                .groupBy(*MATRIX_KEYS, "umi").agg(F.sum("reads").alias("reads")))
    molecule = F.sum("reads").over(Window.partitionBy("run_id", "barcode", "gene_id", "umi"))
    kept = repaired.withColumn("all_reads", molecule).where(100 * F.col("reads") >= share * F.col("all_reads")).drop("all_reads")
    return merge_umis(kept).select(*MATRIX_KEYS, "umi_count")


def umi_correction(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Molecule counts after merging UMIs one substitution apart.

    Within one (run, sample, barcode, gene), a UMI seen in n reads is merged
    into a neighbour seen in at least 2n − 1 reads (the directional rule);
    ties go to the larger UMI, so equal neighbours merge one way only. A
    molecule is a UMI that merges into no neighbour. Columns: run_id,
    sample, barcode, gene_id, raw_umis, umi_count.
    """
    umis = materialize(assigned_reads(reads, sheet, mapped_only=True)
                       .select(*MATRIX_KEYS, "umi", "read_id").distinct()
                       .groupBy(*MATRIX_KEYS, "umi").agg(F.count(F.lit(1)).alias("reads")))
    totals = umis.groupBy(*MATRIX_KEYS).agg(F.count(F.lit(1)).alias("raw_umis"))
    # A UMI alone in its cell and gene has no neighbours to look for.
    several = umis.join(totals.where("raw_umis > 1"), MATRIX_KEYS, "left_semi")
    merged = (_neighbour_parent(several, MATRIX_KEYS, "umi", "reads", lambda parent, own: parent >= own * 2 - 1)
              .where("parent is not null").groupBy(*MATRIX_KEYS).agg(F.count(F.lit(1)).alias("merged")))
    return totals.join(merged, MATRIX_KEYS, "left").select(
        *MATRIX_KEYS, "raw_umis", (F.col("raw_umis") - F.coalesce("merged", F.lit(0))).alias("umi_count"))
