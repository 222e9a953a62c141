"""Segment words into SentencePiece pieces using only relational operators.

Every substring of a word, up to the maximum piece length, is joined to the piece table. The matches form the edges of
the word's lattice, and a Viterbi pass over them keeps the lowest-cost path to each position.

For unigram models, a path's cost is the sum of its pieces' negated scores. Byte-pair encoding (BPE) scores are merge
ranks, so summing them would not reproduce the BPE ids. However, BPE always applies the best available merge, so it
builds the path whose merges, sorted by rank and position, are lexicographically smallest. Using that sorted list
as the cost lets the same Viterbi pass reproduce the BPE ids exactly.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.piece_model import PieceModel

# An edge is an array of longs: a label that bit-packs its stop, start, piece id and length, followed by its cost. A
# path is also an array of longs, with its cost before its edge labels, so array comparison orders paths by cost. Labels
# are greater than any cost, so an otherwise equal path with one more merge compares as cheaper.
EDGE_LABEL_BASE = 1 << 62
EDGE_LABEL_EXPR = f"{EDGE_LABEL_BASE}L + stop * {1 << 48}L + start * {1 << 40}L + id * {1 << 8}L + stop - start"
PIECE_ID = "int(shiftright(label, 8) & 16777215)"
LENGTH = "int(edge[0] & 255L)"
MAX_WORD_LENGTH = 128

# Extend the lowest-cost path to an edge's start with that edge. A single character adds no merge, so needs no sort.
PREFIX_PATH_EXPR = f"element_at(paths.best, {LENGTH})"
SUMMED_SCORES_PATH_EXPR = f"concat(array({PREFIX_PATH_EXPR}[0] + edge[1], edge[0]), slice({PREFIX_PATH_EXPR}, 2, {MAX_WORD_LENGTH}))"
SORTED_MERGES_PATH_EXPR = f"sort_array(concat({PREFIX_PATH_EXPR}, edge))"
NO_MERGES_PATH_EXPR = "concat(paths.best[0], edge)"
NULL_PATH_EXPR = "CAST(NULL AS array<long>)"


def segment_words(
    requests: DataFrame, model: PieceModel, pieces: pa.Table, num_partitions: int
) -> DataFrame:
    """Group rows of ``word``, ``place`` and ``home`` (a partition id) into ``places`` and ``ids`` per word and home.

    Words must be normalised, 1 to ``MAX_WORD_LENGTH`` characters long, and split by ``piece_boundaries``, so that each
    out-of-vocabulary character is its own word. It is encoded as UTF-8 bytes, or as the unknown id if the model has no
    byte fallback. The requests are shuffled once; the far more numerous edges are never shuffled.
    """
    words = (
        requests.repartitionById(num_partitions, "home")
        .groupBy("home", "word")
        .agg(F.collect_list("place").alias("places"))
        .withColumn("number", F.monotonically_increasing_id())
    )
    max_piece_length = pc.max(pc.utf8_length(pieces["piece"])).as_py()
    substrings = (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(0, stop - {max_piece_length}), stop - 1)) AS start",
        )
        .selectExpr("*", "substring(word, start + 1, stop - start) AS piece")
    )
    # Keep each word's first character even if unmatched, as only that row carries the word through the aggregation.
    edges = (
        substrings.join(
            F.broadcast(requests.sparkSession.createDataFrame(pieces)), "piece", "left"
        )
        .filter("id IS NOT NULL OR stop = 1")
        .selectExpr(
            "number",
            "home",
            "IF(stop = 1, struct(word, places), NULL) AS owner",
            f"IF(id IS NULL, NULL, {_build_edge_expr(model, max_piece_length)}) AS edge",
        )
    )
    lattices = edges.groupBy("number", "home").agg(
        F.expr("collect_list(owner)[0] AS owner"),
        F.expr("sort_array(collect_list(edge)) AS edges"),
    )
    ids_expr = f"IF(size(edges) = 0, {_build_unknown_char_expr(model)}, {_build_viterbi_expr(model)})"
    return lattices.selectExpr("owner.places", f"{ids_expr} AS ids")


def _build_edge_expr(model: PieceModel, max_piece_length: int) -> str:
    """Build the SQL for a matched piece's edge. Merge offsets are unrolled because Spark has no codegen for lambdas."""
    if not model.is_bpe:
        return f"array({EDGE_LABEL_EXPR}, cost[0])"

    def build_bpe_edge(num_merges: int) -> str:
        return f"array({', '.join([EDGE_LABEL_EXPR, *(f'get(cost, {i}) + start' for i in range(num_merges))])})"

    return f"""CASE size(cost)
        WHEN 0 THEN {build_bpe_edge(0)}
        WHEN 1 THEN {build_bpe_edge(1)}
        ELSE slice({build_bpe_edge(max_piece_length - 1)}, 1, stop - start)
    END"""


def _build_viterbi_expr(model: PieceModel) -> str:
    """Build the SQL for the Viterbi pass. Edges are sorted by stop, with the single-character edge last at each stop.

    ``best`` holds the lowest-cost path to every finalised position, most recent first, and ``next`` holds the best
    path found so far to the following position.
    """
    piece_path, char_path = (
        (SORTED_MERGES_PATH_EXPR, NO_MERGES_PATH_EXPR)
        if model.is_bpe
        else (SUMMED_SCORES_PATH_EXPR,) * 2
    )
    return f"""aggregate(
        edges,
        struct(array(array(0L)) AS best, {NULL_PATH_EXPR} AS next),
        (paths, edge) -> IF(
            {LENGTH} = 1,
            struct(concat(array(least(paths.next, {char_path})), paths.best) AS best, {NULL_PATH_EXPR} AS next),
            struct(paths.best AS best, least(paths.next, {piece_path}) AS next)
        ),
        paths -> transform(sort_array(filter(paths.best[0], n -> n >= {EDGE_LABEL_BASE}L)), label -> {PIECE_ID})
    )"""


def _build_unknown_char_expr(model: PieceModel) -> str:
    first_byte_id = model.first_byte_id()
    if first_byte_id is None:
        return f"array({model.processor().unk_id()})"
    return f"transform(regexp_extract_all(hex(owner.word), '..', 0), byte -> {first_byte_id} + int(conv(byte, 16, 10)))"
