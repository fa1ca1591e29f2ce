"""Merkle tree document fingerprints, built entirely from Spark column expressions.

A tree has four levels: root, sections, paragraphs and sentences (the leaves). Every node has a
SHA-256 ``hash`` and a ``length`` in code points, and internal nodes also have ``children``. The
leaves cover the text exactly, so two roots are equal if and only if their texts are, and an edit
changes only the affected leaves and their ancestors.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line, and also at one
in eight paragraphs, selected by hash. This content-defined chunking splits long unstructured texts
at boundaries that are stable under insertions and deletions elsewhere. Null text is treated as
empty and yields a root with no children. Each row is fingerprinted independently, regardless of
its id or any duplicates.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstate.llm.columns import let, prefix_scan, total, sanitize_text

_PARAGRAPH_PATTERN = r"[^\r\n]++[\r\n]*+|[\r\n]++"
_SENTENCE_PATTERN = r"[^.!?]++[.!?\s]*+|[.!?\s]++"
_INNER_LEVELS = 3
_HEX_DIGITS = 64


def tree(text: Column | str) -> Column:
    """Build the Merkle tree for a text. The root ``hash`` is the text's fingerprint."""

    def build_sections(lines: Column, paragraphs: Column) -> Column:
        def get_section_end(line: Column, idx: Column) -> Column:
            ends_with_blank_line = line.endswith("\n\n") | line.endswith("\n\r\n")
            is_last = idx == F.size(lines) - 1
            return F.when(
                ends_with_blank_line | (paragraphs[idx].hash < "2") | is_last, idx + 1
            )

        def build_section(ends: Column, idx: Column) -> Column:
            start = F.coalesce(F.get(ends, idx - 1), F.lit(0))
            return _build_branch(
                "section", F.slice(paragraphs, start + 1, ends[idx] - start)
            )

        return let(
            F.array_compact(F.transform(lines, get_section_end)),
            lambda ends: F.transform(ends, lambda _, idx: build_section(ends, idx)),
        )

    def lines_to_sections(lines: Column) -> Column:
        return let(
            F.transform(lines, _build_paragraph_node),
            lambda paragraphs: build_sections(lines, paragraphs),
        )

    lines = F.regexp_extract_all(sanitize_text(text), F.lit(_PARAGRAPH_PATTERN), 0)
    return _build_branch("root", let(lines, lines_to_sections))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two trees, from 0 to 1. Only equal roots score exactly 1.

    Otherwise this is the length-weighted Jaccard similarity of their distinct leaves, with 1 added
    to the denominator.
    """

    def sum_lengths(leaves: Column) -> Column:
        lengths = F.transform(
            leaves, lambda leaf: leaf.substr(_HEX_DIGITS + 1, 19).cast("long")
        )
        return total(lengths)

    def compute_jaccard(left_keys: Column, right_keys: Column) -> Column:
        intersection = F.array_intersect(left_keys, right_keys)
        union = F.array_union(left_keys, right_keys)
        return sum_lengths(intersection) / (sum_lengths(union) + 1)

    similarity = let(
        _leaf_keys(left),
        lambda left_keys: let(
            _leaf_keys(right), lambda right_keys: compute_jaccard(left_keys, right_keys)
        ),
    )
    return F.when(left.hash == right.hash, 1.0).otherwise(similarity)


def first_difference(left: Column, right: Column) -> Column:
    """Return the start offset of the first differing sentence, or null if the trees are equal."""

    def find_diff_offset(left_node: Column, right_node: Column, levels: int) -> Column:
        def descend_into_child(idx: Column) -> Column:
            prefix_length = total(
                F.slice(left_node.children.getField("length"), 1, idx)
            )
            if levels == 1:
                return prefix_length
            offset_in_child = find_diff_offset(
                F.get(left_node.children, idx),
                F.get(right_node.children, idx),
                levels - 1,
            )
            return prefix_length + F.coalesce(offset_in_child, F.lit(0))

        hash_matches = F.zip_with(
            left_node.children,
            right_node.children,
            lambda a, b: a.hash.eqNullSafe(b.hash),
        )
        return let(
            (F.array_position(hash_matches, False) - 1).cast("int"), descend_into_child
        )

    return F.when(left.hash != right.hash, find_diff_offset(left, right, _INNER_LEVELS))


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``tree``, which can be stored instead of its text."""
    return docs.select("doc_id", tree("text").alias("tree"))


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two ``compute_fingerprints`` outputs at paragraph level, matching on ``doc_id``.

    Each row has the ``change`` (``removed`` or ``added``) and the paragraph's ``start`` and ``end``
    in the old or new text, respectively. Only roots and sections that differ are expanded. Moved
    or duplicated paragraphs do not count as edits. A document that is missing from one side, or
    has a null id, is reported as entirely removed or added.
    """
    old_nodes, new_nodes = (
        df.select("doc_id", F.lit(0).alias("start"), "tree.*")
        for df in (old_df, new_df)
    )
    for _ in ("sections", "paragraphs"):
        old_nodes, new_nodes = _explode_children(
            _find_unmatched_nodes(old_nodes, new_nodes)
        ), _explode_children(_find_unmatched_nodes(new_nodes, old_nodes))
    removed = _find_unmatched_nodes(old_nodes, new_nodes).withColumn(
        "change", F.lit("removed")
    )
    added = _find_unmatched_nodes(new_nodes, old_nodes).withColumn(
        "change", F.lit("added")
    )
    end = F.col("start") + F.col("length")
    return removed.unionByName(added).select(
        "doc_id", "change", "start", end.alias("end")
    )


def _build_node(
    node_type: str, content: Column, length: Column, *extra_fields: Column
) -> Column:
    """Build a node struct. Hashing the type too keeps text from colliding with a list of hashes."""
    digest = F.sha2(F.concat(F.lit(f"{node_type}:"), content), 256)
    return F.struct(digest.alias("hash"), length.alias("length"), *extra_fields)


def _build_branch(node_type: str, children: Column) -> Column:
    def build_parent(nodes: Column) -> Column:
        hashes = nodes.getField("hash")
        lengths = nodes.getField("length")
        return _build_node(
            node_type, F.concat_ws("", hashes), total(lengths), nodes.alias("children")
        )

    return let(children, build_parent)


def _build_paragraph_node(line: Column) -> Column:
    sentences = F.regexp_extract_all(line, F.lit(_SENTENCE_PATTERN), 0)
    leaves = F.transform(
        sentences,
        lambda sentence: _build_node("sentence", sentence, F.length(sentence)),
    )
    return _build_branch("paragraph", leaves)


def _leaf_keys(root: Column) -> Column:
    """Concatenate each leaf's hash and length, as Spark intersects string arrays in linear time."""
    nodes = root.children
    for _ in range(_INNER_LEVELS - 1):
        nodes = F.flatten(nodes.getField("children"))
    return F.transform(
        nodes, lambda leaf: F.concat(leaf.hash, leaf["length"].cast("string"))
    )


def _find_unmatched_nodes(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
    return nodes.join(
        other_nodes.select("doc_id", "hash"), ["doc_id", "hash"], "left_anti"
    )


def _explode_children(nodes: DataFrame) -> DataFrame:
    """Explode ``nodes`` into one row per child, each with its own ``start`` offset."""
    ends = prefix_scan(F.col("children.length"), operator.add).alias("end")
    children = nodes.select("doc_id", "start", F.inline(F.arrays_zip("children", ends)))
    start = F.col("start") + F.col("end") - F.col("children.length")
    return children.select("doc_id", start.alias("start"), "children.*")
