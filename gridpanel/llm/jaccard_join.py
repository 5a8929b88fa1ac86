"""Near-duplicate detection: an exact Jaccard join on word shingles using a token-group matrix.

1. Documents with too many unique shingles to reach the similarity threshold are pruned.
2. Runs of near duplicates are merged into *clusters*. A document joins a cluster only through a
   verified link, so pairs within a cluster never need to be compared, however large it is.
3. The remaining candidates are partitioned into *groups* of similar sets, linked or not, such as
   web pages from one template. Each group is stored in pages, each with the union of its tokens
   (``token_pages``).
4. The matrix records which groups contain each token, and thus which groups each group must query.
   A query's overlap with a page's union is an upper bound on its overlap with any member, so only
   qualifying pages are searched.

The partitioning affects only performance: the queries find any links it misses.

See Li, Yu and Koudas, "LES3: learning-based exact set similarity search" (2021).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridpanel.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    enumerate_segments,
    find_run_offsets,
    slice_batch,
    slice_text_batches,
)
from gridpanel.llm.components import components
from gridpanel.llm.expressions import id_and_text
from gridpanel.llm.occurrences import (
    Occurrences,
    estimate_num_partitions,
    find_repeated_positions,
    build_32bit_occurrences,
)
from gridpanel.llm.selection import deduplicate_documents
from gridpanel.llm.token_pages import Page, find_cluster_links
from gridpanel.llm.words import Words, mix64, window_hashes
from gridpanel.storage.scratch import Lookup, materialize, materialize_result

# Large groups are stored in pages of about this many tokens, each with its own token union.
PAGE_TOKENS = 1_000_000
# Each member counts as at least this many tokens, which limits the number of members per page.
_MIN_MEMBER_TOKENS = 250

# Number of sort orders. Each sorts the sets by a key that similar sets tend to share.
_NUM_GROUPING_KEYS = 2
# In each sort order, a set may join the clusters of preceding sets, up to this many tokens back.
_MAX_NEIGHBOUR_TOKENS = 30_000
_TOKENS_PER_BATCH = 200_000
_SETS_SCHEMA = "doc_id long, size long, tokens array<long>, keys array<long>"


@materialize_result
def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Find connected components of documents linked by Jaccard similarity of at least ``min_percent``.

    Returns ``(doc_id, n_shingles, component_id)`` for every row, where ``component_id`` is the
    component's lowest id. Shingles are word n-grams with A to Z lowercased, compared by 64-bit
    fingerprint. A text shorter than ``shingle_words`` is one shingle. The threshold is inclusive.

    A null or blank text has no shingles and no links; all other texts are compared in full. Rows
    with a null id are excluded. Rows that share an id count as one document with all their links.
    Other columns are not read, and an empty input yields no rows.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be positive, and min_percent from 1 to 100"
        )
    rows = docs.select(*id_and_text()).filter("doc_id IS NOT NULL")
    num_partitions = estimate_num_partitions(rows)
    sets = _build_shingle_sets(
        rows, _Shingler(shingle_words, min_percent), num_partitions
    )
    candidates = sets.filter("size(keys) > 0")
    clusters = Lookup(components(_grouping_links(candidates, min_percent)))
    profiles = _build_profiles(
        _with_root(candidates, clusters, "doc_id", "cluster"),
        min_percent,
        num_partitions,
    )
    merged_clusters = Lookup(
        components(_find_cross_cluster_links(profiles, min_percent))
    )
    clustered = _with_root(sets.select("doc_id", "size"), clusters, "doc_id", "cluster")
    return _with_root(clustered, merged_clusters, "cluster", "component_id").selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return one row per component, the one with the lowest id, with all its columns."""

    def find_rows_to_drop(rows: DataFrame) -> DataFrame:
        assignments = find_near_duplicates(rows, shingle_words, min_percent)
        return assignments.filter("doc_id != component_id")

    return deduplicate_documents(docs, find_rows_to_drop)


def _with_root(rows: DataFrame, roots: Lookup, node: str, root_col: str) -> DataFrame:
    joined = rows.join(roots.join_side.toDF(node, root_col), node, "left")
    return joined.withColumn(root_col, F.coalesce(root_col, node))


def _build_shingle_sets(
    rows: DataFrame, shingler: _Shingler, num_partitions: int
) -> DataFrame:
    """Return each document's shingle count, plus its shingles if it is a near-duplicate candidate."""
    shared = find_repeated_positions(
        rows, shingler.probes, np.uint32, num_partitions, spare_first=False
    )
    shared_counts = Lookup(shared.select("doc_id", F.size("positions").alias("shared")))
    with_counts = rows.join(shared_counts.join_side, "doc_id", "left")
    sets = with_counts.mapInArrow(shingler.contenders, _SETS_SCHEMA)
    return materialize(sets.withColumn("set_no", F.monotonically_increasing_id()))


def _grouping_links(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return verified links from sets to their cluster leaders. Sorting splits up skewed keys."""
    rotated_keys = f"slice(keys || keys, turn, {_NUM_GROUPING_KEYS})"
    sorted_sets = (
        sets.withColumn(
            "turn", F.explode(F.sequence(F.lit(1), F.lit(_NUM_GROUPING_KEYS)))
        )
        .selectExpr(
            "doc_id", "tokens", f"{rotated_keys} AS keys", "hash(doc_id, turn) AS place"
        )
        .orderBy(*(F.col("keys")[i] for i in range(_NUM_GROUPING_KEYS)), "place")
    )

    def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, neighbours = None, None
        for batch in batches:
            links = []
            for doc_id, key, tokens in zip(
                batch[0].to_pylist(), batch[1].to_pylist(), batch[2]
            ):
                if key != current_key:
                    current_key = key
                    neighbours = _NeighbourCache(min_percent)
                leaders = neighbours.add(
                    doc_id, np.array(tokens.values).view(np.uint64)
                )
                links += ({"doc_id": doc_id, "leader": leader} for leader in leaders)
            if links:
                yield pa.RecordBatch.from_pylist(links)

    keyed_sets = sorted_sets.selectExpr("doc_id", "keys[0] AS key", "tokens")
    return keyed_sets.mapInArrow(link_neighbours, "doc_id long, leader long")


class _NeighbourCache:
    """Sliding window of recent sets that share a key, each with its cluster leader's id."""

    def __init__(self, min_percent: int):
        self._percent = min_percent
        self._sets: list[np.ndarray] = []
        self._leaders: list[int] = []

    def add(self, doc_id: int, tokens: np.ndarray) -> set[int]:
        """Add a sorted token set, merge the clusters it links to, and return their leaders."""
        matched_leaders = set()
        if self._sets:
            sizes = np.array(list(map(len, self._sets)))
            cached_tokens = np.concatenate(self._sets)
            is_shared = (
                tokens.take(np.searchsorted(tokens, cached_tokens), mode="clip")
                == cached_tokens
            )
            overlaps = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
            )
            is_match = (100 + self._percent) * overlaps >= self._percent * (
                sizes + len(tokens)
            )
            matched_leaders = set(compress(self._leaders, is_match))
            if np.any(2 * overlaps == sizes + len(tokens)):
                return matched_leaders
            num_to_evict = np.searchsorted(
                np.cumsum(sizes), len(cached_tokens) - _MAX_NEIGHBOUR_TOKENS
            )
            del self._sets[:num_to_evict], self._leaders[:num_to_evict]
        root = min(matched_leaders, default=doc_id)
        self._leaders = [
            *(
                root if leader in matched_leaders else leader
                for leader in self._leaders
            ),
            root,
        ]
        self._sets.append(tokens)
        return matched_leaders


def _find_cross_cluster_links(profiles: DataFrame, min_percent: int) -> DataFrame:
    """Connect all clusters with linked members. The join produces page pairs, never set pairs."""
    members = _group_by_minhash(materialize(profiles))
    groups = materialize(
        members.groupBy("group").agg(
            F.ceil(F.sum("weight") / PAGE_TOKENS).alias("pages"),
            F.expr("min(cluster) != max(cluster) AS is_mixed"),
        )
    )
    large_groups = Lookup(groups.filter("pages > 1").drop("is_mixed"))
    self_pairs = groups.filter("is_mixed").select("group", "group")
    pairs = (
        _find_candidate_group_pairs(members, min_percent)
        .union(self_pairs)
        .toDF("group_a", "group_b")
    )
    pages = _build_pages(members, large_groups)
    for side in "ab":
        join_keys = [f"group_{side}", f"page_{side}"]
        with_counts = pairs.join(
            large_groups.join_side.toDF(join_keys[0], "pages"), join_keys[0], "left"
        )
        exploded = with_counts.withColumn(
            join_keys[1], F.expr("explode(sequence(0L, coalesce(pages, 1) - 1))")
        )
        pairs = exploded.drop("pages").repartition(*join_keys)
    pairs = materialize(pairs.filter("group_a != group_b OR page_a <= page_b"))
    for side in "ab":
        join_keys = [f"group_{side}", f"page_{side}"]
        pairs = pairs.join(pages.toDF(*join_keys, side).hint("merge"), join_keys)

    def compare_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for pair in zip(*batch.columns):
                decoded = (Page.from_blobs(page.as_py()) for page in pair)
                links |= find_cluster_links(
                    *sorted(decoded, key=lambda page: len(page.sizes)), min_percent
                )
            if links:
                yield pa.record_batch(dict(zip("ab", zip(*links))))

    return pairs.select("a", "b").mapInArrow(compare_pages, "a long, b long")


def _build_profiles(
    members: DataFrame, min_percent: int, num_partitions: int
) -> DataFrame:
    """Reduce each set to the tokens that may also occur in another cluster.

    Only those tokens can contribute to a cross-cluster link. Sets with too few are dropped. Within
    a cluster, sets reduced to the same tokens are deduplicated, keeping the smallest original size.
    """
    sets = members.select("set_no", "cluster", "size", "tokens")
    shared = find_repeated_positions(
        sets, _emit_token_occurrences, np.uint32, num_partitions, spare_first=False
    )
    candidates = (
        shared.toDF("set_no", "positions")
        .join(sets.select("set_no", "size"), "set_no")
        .filter(100 * F.size("positions").cast("long") >= min_percent * F.col("size"))
    )
    return (
        sets.join(Lookup(candidates.drop("size")).join_side, "set_no")
        .withColumn("tokens", F.expr("transform(positions, at -> tokens[at])"))
        .groupBy("cluster", "tokens")
        .agg(F.min("size").alias("size"))
    )


def _emit_token_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
    for batch in batches:
        for sets in slice_batch(batch, batch["size"].to_numpy(), _TOKENS_PER_BATCH):
            row, position = enumerate_segments(sets["size"].to_numpy())
            tokens = sets["tokens"].flatten().to_numpy().view(np.uint64)
            occurrences = build_32bit_occurrences(
                tokens, sets["set_no"].to_numpy()[row], position
            )
            yield occurrences._replace(owner=sets["cluster"].to_numpy()[row])


def _group_by_minhash(profiles: DataFrame) -> DataFrame:
    """Group sets by two MinHash values. A cluster larger than one page gets its own group."""
    weighted = profiles.withColumn(
        "weight", F.greatest("size", F.lit(_MIN_MEMBER_TOKENS))
    )
    clusters = weighted.groupBy("cluster").agg(
        (F.sum("weight") > PAGE_TOKENS).alias("is_large")
    )
    minhash_key = F.xxhash64(F.array_min("tokens"), F.array_max("tokens"))
    group_key = F.when(F.col("is_large"), F.xxhash64("cluster")).otherwise(minhash_key)
    flagged = weighted.join(
        Lookup(clusters.filter("is_large")).join_side, "cluster", "left"
    )
    return flagged.withColumn("group", group_key)


def _build_pages(members: DataFrame, large_groups: Lookup) -> DataFrame:
    """Pack each group's members into pages of bounded size, returning ``(group, page, content)``."""
    page_members = (
        members.join(large_groups.join_side, "group", "left")
        .withColumn(
            "page", F.expr("pmod(xxhash64(cluster, tokens), coalesce(pages, 1))")
        )
        .groupBy("group", "page")
        .agg(F.collect_list(F.struct("tokens", "size", "cluster")).alias("members"))
    )
    return materialize(
        page_members.mapInArrow(
            _pack_pages, "`group` long, page long, content array<binary>"
        )
    )


def _pack_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets, sizes, clusters = map(np.asarray, batch["members"].flatten().flatten())
        offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
        page_slices = (slice(start, end) for start, end in pairwise(offsets))
        pages = [
            Page.of(list(sets[span]), sizes[span], clusters[span]).as_blobs()
            for span in page_slices
        ]
        yield pa.record_batch(
            {"group": batch["group"], "page": batch["page"], "content": pages}
        )


def _find_candidate_group_pairs(members: DataFrame, min_percent: int) -> DataFrame:
    """Find group pairs that may contain a cross-cluster link, using prefix and positional filtering.

    With tokens sorted rarest first, the overlap of two sets is at most the number of tokens
    remaining from their first shared token onward. This gives each token in a set a *reach*: the
    size of the largest set that could match if that token were the first one shared.
    """
    member_id = F.xxhash64("cluster", "tokens").alias("member")
    member_tokens = members.select(
        "group", "cluster", member_id, "size", "tokens"
    ).withColumn("token", F.explode("tokens"))
    token_counts = member_tokens.groupBy("token").agg(F.expr("count(*) AS holders"))
    frequency_window = Window.partitionBy("cluster", "member").orderBy(
        F.desc("holders"), "token"
    )
    matrix = materialize(
        member_tokens.join(token_counts.hint("merge"), "token")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .filter(100 * F.col("remaining") >= min_percent * F.col("size"))
        .withColumn(
            "reach",
            F.expr(f"{100 + min_percent:d} * remaining DIV {min_percent:d} - size"),
        )
        .groupBy("token", "group")
        .agg(
            F.expr("min(size) AS size"),
            F.expr("max(reach) AS reach"),
            F.expr(
                "IF(min(cluster) = max(cluster), min(cluster), NULL) AS only_cluster"
            ),
        )
        .select(
            "token", F.struct("group", "size", "reach", "only_cluster").alias("cell")
        )
    )
    # The smaller set of a matching pair has reach >= size, which rules out most boilerplate cells.
    probes = matrix.filter("cell.reach >= cell.size").withColumnRenamed("cell", "probe")
    return (
        probes.join(matrix, "token")
        .filter("probe.group != cell.group")
        .filter("(probe.only_cluster = cell.only_cluster) IS NOT TRUE")
        .filter("cell.size <= probe.reach AND probe.size <= cell.reach")
        .select(
            F.least("probe.group", "cell.group"),
            F.greatest("probe.group", "cell.group"),
        )
        .distinct()
    )


class _Shingler:
    """Two-pass shingling and candidate pruning.

    The first pass samples the shingles whose hash is below a global cutoff and looks them up across
    the corpus. Those found in no other document give a lower bound on a document's unique shingles.
    The cutoff is chosen so that this bound is enough to prune a mostly original document.
    """

    def __init__(self, width: int, min_percent: int):
        self.width = width
        self.percent = min_percent
        self.cut = np.uint64(min(2**64 * (101 - min_percent) // 60, 2**64 - 1))

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Occurrences]:
        for batch in slice_text_batches(batches):
            row, shingles = self._shingles(batch)
            is_probe = shingles <= self.cut
            row, probes = _deduplicate_hashes(row[is_probe], shingles[is_probe])
            _, position = enumerate_segments(np.bincount(row))
            yield build_32bit_occurrences(
                probes, batch["doc_id"].to_numpy()[row], position
            )

    def contenders(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            row, shingles = _deduplicate_hashes(*self._shingles(batch))
            sizes = np.bincount(row, minlength=len(batch))
            probe_counts = np.bincount(row[shingles <= self.cut], minlength=len(batch))
            unique_counts = probe_counts - batch["shared"].fill_null(0).to_numpy()
            is_candidate = (sizes > 0) & (
                100 * (sizes - unique_counts) >= self.percent * sizes
            )
            tokens = shingles[is_candidate[row]]
            keys = _grouping_keys(tokens, lengths_to_offsets(sizes[is_candidate])[:-1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "tokens": _to_int64_lists(tokens, sizes * is_candidate),
                    "keys": _to_int64_lists(keys, _NUM_GROUPING_KEYS * is_candidate),
                }
            )

    def _shingles(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words(pc.ascii_lower(batch["text"]))
        pad_counts = np.where(
            words.counts > 0, np.maximum(self.width - words.counts, 0), 0
        )
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
        lengths = words.counts + pad_counts
        row, start = enumerate_segments(np.maximum(lengths - self.width + 1, 0))
        return row, window_hashes(
            padded, lengths_to_offsets(lengths)[row] + start, self.width
        )


def _deduplicate_hashes(
    row: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for row_hashes in np.split(hashes, find_run_offsets(row)[1:-1]):
        row_hashes.sort()
    unique_idx = find_run_offsets(row, hashes)[:-1]
    return row[unique_idx], hashes[unique_idx]


def _grouping_keys(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute each set's grouping keys, combining two MinHash values per key."""
    multipliers = mix64(np.arange(1, 2 * _NUM_GROUPING_KEYS + 1, dtype=np.uint64)) | 1
    minhashes = np.column_stack(
        [np.minimum.reduceat(tokens * mult, starts) for mult in multipliers]
    )
    return mix64(minhashes[:, ::2]) ^ minhashes[:, 1::2]


def _to_int64_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel().view(np.int64), lengths_to_offsets(counts))
