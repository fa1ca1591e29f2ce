import hashlib
import re

import pytest

from airstate.llm import merkle
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples


def digest(kind: str, parts) -> str:
    return hashlib.sha256(f"{kind}:{''.join(parts)}".encode()).hexdigest()


def reference_merkle_root(text: str) -> str:
    sections = [[]]
    for line in re.findall(r"[^\r\n]+[\r\n]*|[\r\n]+", text):
        sentences = re.findall(r"[^.!?]+[.!?\s]*|[.!?\s]+", line, re.ASCII)
        sections[-1].append(
            digest(
                "paragraph", (digest("sentence", sentence) for sentence in sentences)
            )
        )
        if line.endswith(("\n\n", "\n\r\n")) or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "root", (digest("section", section) for section in sections if section)
    )


def test_roots_match_reference_and_cover_full_text(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, 900) for seed in range(5)]
        + ["x\n" * 30_000]
    )
    trees = merkle.compute_fingerprints(
        with_conflicting_columns(documents(spark, texts))
    )
    expected = [
        (doc_id, reference_merkle_root(text or ""), len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        collect_tuples(trees, "doc_id", "tree.hash", "tree.length"), expected
    )
    assert not re.search("Python|Arrow(Eval|Map)|Exchange", get_executed_plan(trees))


def test_tree_similarity_and_first_difference(spark):
    cases = [
        ("Aa. Bb.\nCc.", "Aa. Bb.\nCc.", 1.0, None),
        (None, "", 1.0, None),
        ("Aa. Bb.\nCc.", "Aa. Xx.\nCc.", 7 / 16, 4),
        ("Aa.\n\nBb. 😀. Cc.", "Aa.\n\nBb. 😀. Dd.", 12 / 19, 12),
        ("Aa.\nBb.\n", "Bb.\nAa.\n", 8 / 9, 0),
        ("Aa.\n", "Aa.\nBb.\n", 4 / 9, 4),
        ("Aa.\nBb.\n", "Aa.\n", 4 / 9, 4),
        ("Aa.", "", 0.0, 0),
    ]
    pairs = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    trees = pairs.select(
        "*", merkle.tree("a").alias("one"), merkle.tree("b").alias("other")
    )
    comparison_cols = merkle.tree_similarity(
        trees.one, trees.other
    ), merkle.first_difference(trees.one, trees.other)
    assert_rows_equal(trees.select("a", "b", *comparison_cols), cases)


@pytest.mark.parametrize("rows", [4, 0])
def test_locate_edits_finds_added_and_removed_paragraphs(spark, rows):
    lines = [f"Paragraph {number:03d}.\n" for number in range(200)]
    edited_lines = [*lines[:20], "New one.\n", *lines[20:150], *lines[151:]]
    old_docs = documents(spark, ["".join(lines), "same", None, "gone"][:rows])
    new_docs = documents(spark, ["".join(edited_lines), "same", "text"][:rows])
    expected = [(0, "added", 300, 309), (0, "removed", 2250, 2265), (2, "added", 0, 4)]
    edits = merkle.locate_edits(
        merkle.compute_fingerprints(old_docs), merkle.compute_fingerprints(new_docs)
    )
    assert_rows_equal(edits, [*expected, (3, "removed", 0, 4)][:rows])
