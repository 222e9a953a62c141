"""Align the tokens of two tokenizers so that embeddings, labels or logits can be transferred between them.

Each tokenizer's output is represented as a token-by-byte incidence matrix. The product ``A @ B.T`` then has an
entry for every pair of overlapping tokens, whose value is the number of bytes they share. Token boundaries common
to both tokenizers split a text into *groups*, and the same product over the token-group incidence matrices links
tokens in the same group.

All functions treat a text as having no tokens if it is null, empty or does not round-trip byte for byte through
both tokenizers. Long texts are aligned in chunks, without truncation. Rows are not deduplicated, columns other than
``doc_id`` and ``text`` are ignored regardless of their names, and empty input produces an empty DataFrame.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.llm.encoders import cache_per_worker
from turnout.llm.sparse import Csr
from turnout.llm.text import span_sums, utf8_bytes, sanitise_text
from turnout.llm.tokenizer_pair import PairEncoder, TokenizerPair, Tokens
from turnout.scale.batches import Batches
from turnout.scale.workspace import materialize_as_parquet

LINK_SCHEMA = "doc_id long, a_index long, b_index long, a_id int, b_id int, weight long"
DOCUMENT_COUNTS_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, tally binary"
)

# A packed token id pair (A's id in the upper 32 bits) and its link count.
PAIR_COUNT_DTYPE = np.dtype([("pair", "<i8"), ("links", "<u4")])
LOW_32_BITS_MASK = (1 << 32) - 1


class LinkKind(StrEnum):
    """Criterion for linking two tokens: overlapping bytes, the same end offset, or the same group."""

    OVERLAP = "overlap"
    SAME_END = "same_end"
    SHARED_GROUP = "shared_group"


@dataclass(frozen=True)
class Links:
    """Ordered indices of linked tokens. ``weights`` holds the number of bytes or groups each pair shares."""

    a: np.ndarray
    b: np.ndarray
    weights: np.ndarray


class Alignment:
    """The links and groups of two token sequences that decode to the same bytes."""

    def __init__(self, a: Tokens, b: Tokens) -> None:
        self.a, self.b = a, b
        self.overlaps = overlaps = _compute_links(
            Csr.of_runs(a.lengths), Csr.of_runs(b.lengths)
        )
        ends = np.flatnonzero(
            np.cumsum(a.lengths).take(overlaps.a)
            == np.cumsum(b.lengths).take(overlaps.b)
        )
        self.group_ends = Links(
            overlaps.a.take(ends), overlaps.b.take(ends), overlaps.weights.take(ends)
        )

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the group index of each token, as one array for A and one for B."""
        end_indices = (self.group_ends.a, self.group_ends.b)
        return tuple(
            np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
            for ends in end_indices
        )

    def links(self, kind: LinkKind) -> Links:
        if kind == LinkKind.SHARED_GROUP:
            return _compute_links(
                *(
                    Csr.of_members(groups, len(self.group_ends.a))
                    for groups in self.groups()
                )
            )
        return self.overlaps if kind == LinkKind.OVERLAP else self.group_ends

    def listings(self, labels: pa.StringArray) -> list[np.ndarray]:
        """Serialize each chunk's groups to bytes as ``a1,a2|b1;a3|b2,b3;``, using labels from ``_build_id_labels``."""
        (a_groups, b_groups), ends = self.groups(), self.group_ends
        a_positions = np.arange(len(a_groups)) + np.append(0, ends.b + 1).take(a_groups)
        b_positions = np.arange(len(b_groups)) + (ends.a + 1).take(b_groups)
        label_indices = np.empty(len(a_positions) + len(b_positions), np.int32)
        label_indices[a_positions], label_indices[b_positions] = (
            3 * self.a.ids,
            3 * self.b.ids,
        )
        label_indices[a_positions.take(ends.a)] += 1
        label_indices[b_positions.take(ends.b)] += 2
        data, offsets = utf8_bytes(labels.take(label_indices))
        return np.split(
            data, offsets[np.cumsum(self.a.per_part + self.b.per_part)[:-1]]
        )


def _compute_links(a: Csr, b: Csr) -> Links:
    product = a @ b.transposed()
    return Links(product.rows(), product.columns, product.values)


def token_links(
    docs_df: DataFrame, tokenizers: TokenizerPair, kind: LinkKind = LinkKind.OVERLAP
) -> DataFrame:
    """Return one ``LINK_SCHEMA`` row per link. Token indices are zero-based per document and tokenizer."""
    return _map_documents(
        docs_df,
        tokenizers,
        partial(_emit_link_batches, kind=LinkKind(kind)),
        LINK_SCHEMA,
    )


def link_counts(
    docs_df: DataFrame, tokenizers: TokenizerPair, kind: LinkKind = LinkKind.OVERLAP
) -> DataFrame:
    """Return the corpus-wide link count (``links``) and total ``weight`` for each ``a_id`` and ``b_id`` pair."""
    grouped = token_links(docs_df, tokenizers, kind).groupBy("a_id", "b_id")
    return grouped.agg(F.count("*").alias("links"), F.sum("weight").alias("weight"))


def document_alignments(docs_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return token, group and ``SAME_END`` link counts for each row, with corpus frequency metrics for its links.

    A link's frequency is the number of links in the corpus with the same id pair. ``count_sum`` sums these, and
    ``n_best`` counts the links with the highest frequency for their B id, including ties. ``groups_sha256`` hashes
    the groups' token ids serialized as ``a1,a2|b1;a3|b2,b3``. For rows without tokens it is empty and all counts are 0.

    When two tokens end at the same offset, one is a suffix of the other. The number of id pairs is therefore roughly
    bounded by the total bytes in both vocabularies, regardless of corpus size, so their counts can be broadcast.
    """
    doc_counts_df = materialize_as_parquet(
        _map_documents(
            docs_df, tokenizers, _count_document_links, DOCUMENT_COUNTS_SCHEMA
        ),
        "alignments",
    )
    partial_counts_df = doc_counts_df.select("tally").mapInArrow(
        _merge_pair_counts, "pair long, links long"
    )
    pair_counts = (
        partial_counts_df.groupBy("pair")
        .agg(F.sum("links").alias("links"))
        .toArrow()
        .sort_by("pair")
    )
    pairs = pair_counts["pair"].to_numpy()
    counts = pair_counts["links"].to_numpy()
    max_counts = np.zeros((pairs & LOW_32_BITS_MASK).max(initial=0) + 1, np.int64)
    np.maximum.at(max_counts, pairs & LOW_32_BITS_MASK, counts)
    support = docs_df.sparkSession.sparkContext.broadcast(
        (pairs, counts, counts == max_counts[pairs & LOW_32_BITS_MASK])
    )
    metrics_schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"
    return doc_counts_df.mapInArrow(
        partial(_score_documents, support=support),
        f"{metrics_schema}, groups_sha256 string",
    )


def _map_documents(
    docs_df: DataFrame,
    tokenizers: TokenizerPair,
    map_fn: Callable[..., Batches],
    schema: str,
) -> DataFrame:
    input_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitise_text("text").alias("text"),
    )
    return input_df.mapInArrow(
        partial(
            map_fn,
            encoder=cache_per_worker(
                docs_df.sparkSession, partial(PairEncoder, tokenizers)
            ),
        ),
        schema,
    )


def _emit_link_batches(
    batches: Batches, encoder: Callable[[], PairEncoder], kind: LinkKind
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a_offsets, b_offsets = np.zeros((2, batch.num_rows), np.int64)
        for doc_indices, a, b in encoder().encode(batch["text"]):
            links = Alignment(a, b).links(kind)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(doc_indices, a.per_part)[links.a]
                    ),
                    "a_index": _assign_token_indices(
                        np.repeat(doc_indices, a.per_part), a_offsets
                    )[links.a],
                    "b_index": _assign_token_indices(
                        np.repeat(doc_indices, b.per_part), b_offsets
                    )[links.b],
                    "a_id": a.ids[links.a],
                    "b_id": b.ids[links.b],
                    "weight": links.weights,
                }
            )


def _assign_token_indices(doc_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each token's index in its document, updating the running token counts in ``offsets`` in place."""
    token_indices = (
        np.arange(len(doc_indices))
        - np.searchsorted(doc_indices, doc_indices)
        + offsets[doc_indices]
    )
    offsets += np.bincount(doc_indices, minlength=len(offsets))
    return token_indices


def _build_id_labels(vocab_size: int) -> pa.StringArray:
    """Build three labels per token id: its decimal value followed by a comma, a pipe or a semicolon."""
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(vocab_size)
            for delimiter in ",|;"
        ]
    )


def _count_document_links(
    batches: Batches, encoder: Callable[[], PairEncoder]
) -> Iterator[pa.RecordBatch]:
    labels = _build_id_labels(max(map(len, encoder().spellings.values())))
    for batch in batches:
        n_a, n_b, n_groups = np.zeros((3, batch.num_rows), np.int64)
        digests, pair_counts = [hashlib.sha256() for _ in n_a], [
            np.zeros(0, PAIR_COUNT_DTYPE)
        ] * batch.num_rows
        for doc_indices, a, b in encoder().encode(batch["text"]):
            alignment = Alignment(a, b)
            links = alignment.links(LinkKind.SAME_END)
            pairs = a.ids.take(links.a).astype(np.int64) << 32 | b.ids.take(links.b)
            pairs_by_chunk = np.split(
                pairs, np.searchsorted(links.a, np.cumsum(a.per_part)[:-1])
            )
            for doc_index, chunk_pairs, group_bytes in zip(
                doc_indices.tolist(),
                pairs_by_chunk,
                alignment.listings(labels),
                strict=True,
            ):
                digests[doc_index].update(b";" if n_groups[doc_index] else b"")
                digests[doc_index].update(group_bytes[:-1])
                pair_counts[doc_index] = _update_pair_counts(
                    pair_counts[doc_index], chunk_pairs
                )
                n_groups[doc_index] += len(chunk_pairs)
            np.add.at(n_a, doc_indices, a.per_part)
            np.add.at(n_b, doc_indices, b.per_part)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": n_groups,
                "groups_sha256": [
                    digest.hexdigest() if n else ""
                    for digest, n in zip(digests, n_groups, strict=True)
                ],
                "tally": [counts.tobytes() for counts in pair_counts],
            }
        )


def _update_pair_counts(pair_counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    if len(pair_counts):
        unique_pairs, counts = _sum_links_by_pair(
            np.append(pair_counts["pair"], unique_pairs),
            np.append(pair_counts["links"], counts),
        ).columns
    updated_counts = np.empty(len(unique_pairs), PAIR_COUNT_DTYPE)
    updated_counts["pair"], updated_counts["links"] = unique_pairs, counts
    return updated_counts


def _sum_links_by_pair(pairs: np.ndarray, counts: np.ndarray) -> pa.Table:
    grouped = pa.table({"pair": pairs, "links": counts.astype(np.int64)}).group_by(
        "pair", use_threads=False
    )
    return grouped.aggregate([("links", "sum")]).rename_columns(["pair", "links"])


def _merge_pair_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
    totals = _sum_links_by_pair(*np.zeros((2, 0), np.int64))
    for batch in batches:
        entries = utf8_bytes(batch["tally"])[0].view(PAIR_COUNT_DTYPE)
        totals = _sum_links_by_pair(
            np.append(totals["pair"], entries["pair"]),
            np.append(totals["links"], entries["links"]),
        )
    yield from totals.to_batches()


def _score_documents(batches: Batches, support: Broadcast) -> Iterator[pa.RecordBatch]:
    pairs, corpus_counts, is_best = support.value
    for batch in batches:
        data, offsets = utf8_bytes(batch["tally"])
        entries, bounds = (
            data.view(PAIR_COUNT_DTYPE),
            offsets // PAIR_COUNT_DTYPE.itemsize,
        )
        encoded = pa.array(entries["pair"].copy()).dictionary_encode()
        counts = entries["links"].astype(np.int64)
        indices = np.searchsorted(pairs, encoded.dictionary).take(encoded.indices)
        metrics = {
            "n_links": counts,
            "n_best": counts * is_best.take(indices),
            "count_sum": counts * corpus_counts.take(indices),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}
            | {
                name: span_sums(values, bounds[:-1], bounds[1:])
                for name, values in metrics.items()
            }
            | {"groups_sha256": batch["groups_sha256"]}
        )
