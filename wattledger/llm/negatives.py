"""Hard negative mining: find rows with a different label that score almost as high as an anchor's positives.

Each vector is stored once, together with the means and standard deviations of its segments. Anchors
are broadcast against that table in fixed-size blocks, first to find their positives and then to find
the negatives scoring just below them. Each task prunes candidate pairs from the widest segments to
the narrowest, scores the rest exactly, and emits only its top-k rows. Both sides are sorted by label
within partitions, so the positive search skips most tiles. The result matches a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_distinct,
    desc,
    floor,
    forall,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from wattledger.llm.corpus import CheckpointFn, checkpoint_table, workspace
from wattledger.llm.segments import (
    SCORE_LIMIT,
    BandSearch,
    SegmentLayout,
    Tile,
    split_into_tiles,
    padded,
    to_binary,
)
from wattledger.operators.keyed import latest
from wattledger.session import create_scratch_folder
from wattledger.storage import SharedPath

SCALE = 256
SEGMENT_WIDTHS = (16, 4, 2)
# Number of anchor vector components per broadcast. Each takes about 11 bytes, including summaries.
BLOCK_COMPONENTS = 1 << 20

_INDEX_SCHEMA = "vec_id long, label long, vector binary, summaries binary"
_MATCH_SCHEMA = "anchor_id long, band int, vec_id long, score long"
_TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class SegmentIndex:
    """A checkpointed table of `vec_id`, hashed `label`, quantised `vector` and segment `summaries`."""

    rows: DataFrame
    layout: SegmentLayout


def build_index(
    vectors: DataFrame, scale: float = SCALE, widths: tuple[int, ...] = SEGMENT_WIDTHS
) -> SegmentIndex:
    """Index a table of `vec_id`, `label` and `embedding`, quantising each component to `floor(scale * component)`.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. The rest
    are deduplicated by id, keeping the greatest by label and vector. Vectors may be of any length or
    empty, and are zero-padded. Other columns are ignored, and an empty table gives an empty index.
    Components large enough to overflow a 64-bit score raise an error.
    Vectors are shuffled only if there are duplicate ids.
    """
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    valid_df = (
        vectors.select(col("vec_id").cast("long"), "label", "embedding")
        .dropna()
        .filter(is_finite)
    )
    max_length, has_duplicates = valid_df.agg(
        F.max(F.size("embedding")), F.count("*") > count_distinct("vec_id")
    ).first()
    layout = SegmentLayout.fitting(max_length or 0, widths)
    deduplicated_df = (
        latest(valid_df, ["vec_id"], ["label", "embedding"])
        if has_duplicates
        else valid_df
    )
    deduplicated_df = deduplicated_df.withColumn(
        "label", xxhash64("label")
    ).sortWithinPartitions("label")
    return SegmentIndex(
        checkpoint_table(
            deduplicated_df.mapInArrow(
                partial(_summarise_batches, layout=layout, scale=scale), _INDEX_SCHEMA
            )
        ),
        layout,
    )


def mine_negatives(
    index: SegmentIndex,
    is_anchor: Column | str,
    positives: int = 5,
    negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return `(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)` rows for each anchor.

    `is_anchor` is a predicate on `vec_id`. A row's score is its inner product with the anchor. Rows are
    ranked by descending score, with ties broken by the smaller id. An anchor's positives are the
    top-ranked other rows with the same label. A positive's negatives are the top-ranked rows with a
    different label that score between `min_percent` and `max_percent` of its score, inclusive. If fewer
    rows qualify than requested, all are used. A positive with no negatives, such as one scoring
    below 0, produces no output.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent <= max_percent <= 200:
        raise ValueError(
            "ask for at least one positive and one negative, at rising percentages from 0 to 200"
        )
    spark = index.rows.sparkSession
    output_dir = create_scratch_folder(spark, "negatives")
    anchors_dir = create_scratch_folder(spark, "anchors")
    unbounded_band = {"lows": lit([-SCORE_LIMIT]), "highs": lit([SCORE_LIMIT])}
    negative_bands = {
        "lows": _score_thresholds(min_percent, ceil),
        "highs": _score_thresholds(max_percent, floor),
    }
    try:
        block_size = max(block_components // index.layout.dimensions, 1)
        for anchors_df in _iter_anchor_blocks(
            index.rows.filter(is_anchor), block_size, anchors_dir
        ):
            with workspace(spark, "mining") as save:
                positives_df = _search(
                    index, anchors_df.withColumns(unbounded_band), positives, True, save
                )
                ranked_positives = sort_array(
                    collect_list(struct("rank", "vec_id", "score"))
                ).alias("positives")
                positives_df = positives_df.groupBy("anchor_id").agg(ranked_positives)
                anchor_bands_df = anchors_df.join(
                    positives_df, col("vec_id") == col("anchor_id")
                ).withColumns(negative_bands)
                negatives_df = _search(index, anchor_bands_df, negatives, False, save)
                _build_triplets(
                    negatives_df.join(positives_df, "anchor_id")
                ).write.mode("append").parquet(str(output_dir))
    finally:
        anchors_dir.remove()
    return spark.read.schema(_TRIPLET_SCHEMA).parquet(str(output_dir))


def _iter_anchor_blocks(
    anchors: DataFrame, size: int, folder: SharedPath
) -> Iterator[DataFrame]:
    """Yield anchors in blocks of at most `size` rows. Each block is one file, so the writer enforces the limit."""
    if count := anchors.count():
        partitioned_df = anchors.repartition(
            math.ceil(count / size)
        ).sortWithinPartitions("label")
        partitioned_df.write.option("maxRecordsPerFile", size).mode("append").parquet(
            str(folder)
        )
        for file_name in folder.entries():
            yield folder.spark.read.schema(anchors.schema).parquet(
                str(folder / file_name)
            )


def _score_thresholds(percent: int, round_fn: Callable[[Column], Column]) -> Column:
    """Return the given percentage of each score in `positives`, using exact decimal arithmetic."""
    return transform(
        "positives.score",
        lambda score: round_fn(score.cast("decimal(19)") * percent / 100).cast("long"),
    )


def _search(
    index: SegmentIndex,
    block: DataFrame,
    count: int,
    same_label: bool,
    save: CheckpointFn,
) -> DataFrame:
    """Return the top `count` rows, with their `rank`, per anchor in `block` and score band (`lows` to `highs`)."""
    anchors = block.sparkSession.sparkContext.broadcast(
        block.select(*index.rows.columns, "lows", "highs").toArrow()
    )
    search_partition = partial(
        _search_batches,
        anchors=anchors,
        layout=index.layout,
        count=count,
        same_label=same_label,
    )
    rank = row_number().over(
        Window.partitionBy("anchor_id", "band").orderBy(desc("score"), "vec_id")
    )
    try:
        return save(
            index.rows.mapInArrow(search_partition, _MATCH_SCHEMA)
            .withColumn("rank", rank)
            .filter(col("rank") <= count)
        )
    finally:
        anchors.destroy()


def _build_triplets(matches_df: DataFrame) -> DataFrame:
    positive = col("positives")[col("band")]
    return matches_df.select(
        "anchor_id",
        positive["vec_id"].alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        col("score").alias("negative_score"),
    )


def _summarise_batches(
    batches: Iterator[pa.RecordBatch], layout: SegmentLayout, scale: float
) -> Iterator[pa.RecordBatch]:
    for rows in (tile for batch in batches for tile in split_into_tiles(batch)):
        vectors = layout.quantise(rows["embedding"], scale)
        binary_columns = {
            "vector": to_binary(vectors),
            "summaries": to_binary(layout.summarise(vectors)),
        }
        yield pa.record_batch(
            {"vec_id": rows["vec_id"], "label": rows["label"], **binary_columns}
        )


def _search_batches(
    batches: Iterator[pa.RecordBatch],
    anchors: Broadcast,
    layout: SegmentLayout,
    count: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    searches = []
    for anchor_tile in split_into_tiles(anchors.value):
        lows, highs = (
            padded(anchor_tile[column].combine_chunks(), fill_value)
            for column, fill_value in (("lows", 1), ("highs", 0))
        )
        searches.append(
            BandSearch(Tile(anchor_tile, layout), lows, highs, count, same_label)
        )
    for rows in (
        Tile(tile, layout) for batch in batches for tile in split_into_tiles(batch)
    ):
        for search in searches:
            search.add(rows)
    yield from (search.found() for search in searches)
