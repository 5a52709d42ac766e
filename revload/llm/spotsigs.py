"""SpotSigs near-duplicate detection using only built-in DataFrame functions.

See Theobald, Siddharth and Paepcke, "SpotSigs" (SIGIR 2008). Stopwords such as articles are
frequent in prose and rare in menus and banners. Each one anchors a signature, made up of the
stopword and a chain of the content words that follow it. Document similarity is the Jaccard
similarity of the signature sets, which is bounded above by the ratio of the set sizes.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revload.llm.corpus import integers, let, sanitize_text
from revload.operators.components import connected_components
from revload.operators.joins import salted_join
from revload.sources.scratch import materialize

# The most common stopwords in English, German, French and Spanish.
COMMON_WORDS = tuple("""
    the a an of and to in is are was be that this it for with as by from has have
    der die das den dem ein eine und ist nicht mit von zu auf sich im für
    le la les un une des du de et est que qui dans pour sur par avec au
    el los las una y en es por con para del al se su lo
    """.split())

SIGNATURE_BITS = 48

_BUCKET_KEYS = ["signature", "partition"]


@dataclass(frozen=True)
class SpotSigs:
    """Signature scheme that chains ``chain_length`` content words after each anchor.

    A chain takes every ``distance``-th content word. ``long_run`` is the number of consecutive
    non-anchor words at which a run is considered longer than is typical of prose or a banner.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    distance: int = 1
    chain_length: int = 2
    long_run: int = 16

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct signature hashes of a non-null text.

        Words are lowercased runs of letters and digits. The start of the text also acts as an
        anchor, and chains are truncated at the end of the text. In a long run with no anchor word,
        such as a list or a passage in another language, every word starts a chain. The same applies
        to a shorter run that spans the whole text. A text with no words has no signatures.
        """
        words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.sort_array(F.array_distinct(let(words, self._of_words)))

    def _of_words(self, words: Column) -> Column:
        positions = integers(F.lit(0), F.size(words))
        anchor_positions = F.filter(
            positions, lambda pos: words[pos].isin(*self.anchors)
        )
        content = F.filter(words, lambda word: ~word.isin(*self.anchors))
        return let(
            F.struct(anchor_positions.alias("spots"), content.alias("content")),
            lambda parsed: self._of_spots(words, parsed.spots, parsed.content),
        )

    def _of_spots(
        self, words: Column, anchor_positions: Column, content: Column
    ) -> Column:
        def hash_chain(anchor: Column, start: Column) -> Column:
            offsets = range(
                self.distance - 1, self.distance * self.chain_length, self.distance
            )
            chain = [F.get(content, start + offset) for offset in offsets]
            return F.shiftrightunsigned(F.xxhash64(anchor, *chain), 64 - SIGNATURE_BITS)

        # Anchor i is preceded by i other anchors, so pos - i content words come before it.
        anchored = F.transform(
            anchor_positions, lambda pos, i: hash_chain(words[pos], pos - i)
        )
        starts = self._unanchored_starts(anchor_positions, F.size(content))
        return F.concat(
            anchored, F.transform(starts, lambda start: hash_chain(F.lit(""), start))
        )

    def _unanchored_starts(self, anchor_positions: Column, n_content: Column) -> Column:
        """Return the content word indices at which a chain starts without an anchor word."""

        def expand_long_run(start: Column, end: Column) -> Column:
            return F.when(end - start >= self.long_run, integers(start, end)).otherwise(
                F.array()
            )

        text_start = F.array(F.lit(0))
        boundaries = F.transform(anchor_positions, lambda pos, i: pos - i)
        runs = F.zip_with(
            F.concat(text_start, boundaries),
            F.array_append(boundaries, n_content),
            expand_long_run,
        )
        starts = F.concat(text_start, F.flatten(runs))
        return F.when(F.size(anchor_positions) > 0, starts).otherwise(
            integers(F.lit(0), n_content)
        )


def fingerprint(docs: DataFrame, scheme: SpotSigs = SpotSigs()) -> DataFrame:
    """Add the ``signatures`` of ``text`` and their string form, ``fingerprint``.

    Identical texts get identical values in any corpus. Null and empty texts get empty values, and
    long texts are not truncated. Existing columns with these two names are replaced; all other
    columns and all rows, including duplicates, are preserved. Empty input gives empty output.
    """
    signatures_df = docs.withColumn("signatures", scheme.signatures(sanitize_text()))
    return signatures_df.withColumn(
        "fingerprint", signatures_to_hex(F.col("signatures"))
    )


def signatures_to_hex(signatures: Column) -> Column:
    """Format the signatures as a space-separated hexadecimal string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), " "
    )


def length_partition(signatures: Column, threshold: float) -> Column:
    """Assign a partition by set size, so similar sets fall in the same or adjacent partitions."""
    width = 1e-9 - math.log(threshold)
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / width)


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    overlap = F.size(F.array_intersect(left, right))
    total_size = F.size(left) + F.size(right)
    return F.coalesce(
        let(overlap, lambda n: F.try_divide(n, total_size - n)), F.lit(1.0)
    )


def is_similar(left: Column, right: Column, threshold: float) -> Column:
    """Check if Jaccard similarity meets the threshold, short-circuiting on the length filter."""
    return F.when(
        _passes_length_filter(F.size(left), F.size(right), threshold),
        likeness(left, right) >= threshold,
    ).otherwise(False)


def classes(signatures_df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id`` and ``class_id`` for each row.

    ``class_id`` is the minimum id in the row's connected component of :func:`find_similar_pairs`
    matches.

    Buckets are never expanded into all pairs. Each set is first compared with one pivot per bucket,
    which links near-duplicates in linear time. Only the sets outside a bucket's largest component
    are then compared with the rest of the bucket, so no edge between components is missed.

    Rows with no signatures form their own clusters, and rows with a null id get a null
    ``class_id``. Duplicate rows are preserved and other columns are ignored. Empty input gives
    empty output.
    """
    rows, unique_sets = _deduplicate_sets(signatures_df)
    members = _bucket_members(unique_sets, threshold)
    pivots = materialize(
        members.groupBy(*_BUCKET_KEYS).agg(F.min("entry").alias("other"))
    )
    roots = connected_components(
        _find_links(
            salted_join(members, pivots, _BUCKET_KEYS, "inner"), unique_sets, threshold
        )
    )
    roots = connected_components(
        roots.union(
            _find_links(
                _cross_component_candidates(members, roots), unique_sets, threshold
            )
        )
    )

    sets_with_roots = unique_sets.join(
        roots.toDF("digest", "root"), "digest", "left"
    ).select("digest", "id", F.coalesce("root", "digest").alias("root"))
    class_ids = materialize(
        sets_with_roots.groupBy("root").agg(F.min("id").alias("class_id"))
    )
    class_lookup = salted_join(sets_with_roots, class_ids, ["root"], "inner").select(
        "digest", "class_id"
    )
    return _join_back_to_rows(rows, class_lookup, "class_id")


def find_similar_pairs(
    signatures_df: DataFrame, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Run a similarity self-join on (``doc_id``, ``signatures``) and return membership and pairs.

    The first DataFrame maps each row's ``doc_id`` to its ``representative``, the minimum id with
    identical signatures. The second has ``left_id`` < ``right_id`` and ``likeness`` for every pair
    of sets at or above the threshold. Rows with no id or no signatures match nothing.

    Candidates are blocked by length partition and prefix-filtered to their rarest signatures, so
    boilerplate generates no pairs. Neither do exact duplicates, which are deduplicated first. A
    group of near-duplicates still produces all of its pairs; :func:`classes` avoids that cost.
    """
    rows, unique_sets = _deduplicate_sets(signatures_df)
    members = _bucket_members(unique_sets, threshold)
    other_members = members.withColumnRenamed("entry", "other")
    pairs = _verify_candidates(
        salted_join(members, other_members, _BUCKET_KEYS, "inner"),
        unique_sets,
        threshold,
    ).select(
        F.least("left_id", "right_id").alias("left_id"),
        F.greatest("left_id", "right_id").alias("right_id"),
        "likeness",
    )
    representatives = unique_sets.select("digest", F.col("id").alias("representative"))
    return _join_back_to_rows(rows, representatives, "representative"), pairs.filter(
        pairs.left_id < pairs.right_id
    )


def _passes_length_filter(left: Column, right: Column, threshold: float) -> Column:
    return F.least(left, right) >= threshold * F.greatest(left, right) - 1e-9


def _deduplicate_sets(signatures_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their set's ``digest`` (null if unmatchable) and the distinct sets."""
    is_valid = F.col("doc_id").isNotNull() & (F.size("signatures") > 0)
    digest = F.when(is_valid, F.md5(signatures_to_hex(F.col("signatures"))))
    rows = materialize(
        signatures_df.select("doc_id", "signatures", digest.alias("digest"))
    )
    unique_sets = materialize(
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("signatures").alias("signatures"))
    )
    return rows.drop("signatures"), unique_sets


def _join_back_to_rows(
    rows: DataFrame, digest_lookup: DataFrame, name: str
) -> DataFrame:
    joined = salted_join(rows, digest_lookup, ["digest"], "left")
    return joined.select("doc_id", F.coalesce(name, "doc_id").alias(name))


def _bucket_members(unique_sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest signatures, in its own partition and the next (``is_guest``)."""
    postings = unique_sets.select(
        "digest",
        F.size("signatures").alias("length"),
        length_partition(F.col("signatures"), threshold).alias("partition"),
        F.explode("signatures").alias("signature"),
    )
    signature_counts = materialize(
        postings.groupBy("signature").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("digest").orderBy(
        F.desc("count"), "signature"
    )
    prefix_index = materialize(
        salted_join(postings, signature_counts, ["signature"], "inner")
        .withColumn("reach", F.row_number().over(frequency_window))
        .filter(F.col("reach") >= threshold * F.col("length") - 1e-9)
        .drop("count", "reach")
    )
    return prefix_index.withColumn("is_guest", F.explode(F.lit([False, True]))).select(
        "signature",
        (F.col("partition") + F.col("is_guest").cast("int")).alias("partition"),
        F.struct("is_guest", "digest", "length").alias("entry"),
    )


def _cross_component_candidates(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pair bucket members across components, with ``other`` outside the bucket's largest one."""
    members_with_roots = materialize(
        members.join(roots, F.col("entry.digest") == F.col("node"), "left").select(
            *_BUCKET_KEYS, "entry", F.coalesce("root", "entry.digest").alias("root")
        )
    )
    mixed_buckets = materialize(
        members_with_roots.groupBy(*_BUCKET_KEYS, "root")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.max(F.struct("count", "root")).root.alias("largest"),
            F.count("*").alias("classes"),
        )
        .filter(F.col("classes") > 1)
    )
    minority_members = salted_join(
        members_with_roots,
        mixed_buckets,
        _BUCKET_KEYS,
        "left_semi",
        F.col("root") != F.col("largest"),
    )
    other_members = minority_members.withColumnsRenamed(
        {"entry": "other", "root": "other_root"}
    )
    return salted_join(
        members_with_roots,
        other_members,
        _BUCKET_KEYS,
        "inner",
        F.col("root") != F.col("other_root"),
    )


def _verify_candidates(
    candidates: DataFrame, unique_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return distinct candidate pairs that meet the threshold, as digests ``left`` > ``right``."""
    entry, other = F.col("entry"), F.col("other")
    pairs = materialize(
        candidates.filter(
            (entry.digest != other.digest) & ~(entry.is_guest & other.is_guest)
        )
        .filter(_passes_length_filter(entry.length, other.length, threshold))
        .select(
            F.greatest(entry.digest, other.digest), F.least(entry.digest, other.digest)
        )
        .toDF("left", "right")
        .distinct()
    )
    for side in ("left", "right"):
        pairs = salted_join(
            pairs, unique_sets.toDF(side, f"{side}_id", f"{side}_set"), [side], "inner"
        )
    scored_pairs = pairs.withColumn(
        "likeness", likeness(F.col("left_set"), F.col("right_set"))
    )
    return scored_pairs.filter(F.col("likeness") >= threshold)


def _find_links(
    candidates: DataFrame, unique_sets: DataFrame, threshold: float
) -> DataFrame:
    return (
        _verify_candidates(candidates, unique_sets, threshold)
        .select("left", "right")
        .toDF("node", "root")
    )
