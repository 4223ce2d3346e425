import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest

from beatbook.llm import anchors, burrows_wheeler, jobs
from beatbook.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    canonicalize_rows,
    prose,
    with_conflicting_columns,
)


def reference_passage_removal(rows, width):
    """Yield each row's ID, size, removed spans and remaining bytes by indexing every window."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + width]] < doc_id
            ):
                mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, len(data), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def assert_matches_brute_force(spark, rows, width, **options):
    result = remove_repeated_passages(
        documents(spark, rows), width, **options
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept)) for row in result
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(
        reference_passage_removal(rows, width)
    )


@pytest.mark.parametrize("bound", [1, 2, 5, 50])
def test_bounded_lcp_lengths_match_brute_force(bound):
    rng = random.Random(bound)
    texts = [
        b"a",
        b"a" * 300,
        b"mississippi",
        bytes(range(256)) * 2,
        (prose(1) * 3).encode(),
    ]
    texts += [bytes(rng.choices(b"\0ab", k=rng.randint(1, 400))) for _ in range(40)]
    for text in texts:
        suffixes, bwt = burrows_wheeler.transform(np.frombuffer(text, np.uint8), bound)
        prefixes = [text[start : start + bound] for start in suffixes]
        assert prefixes == sorted(prefixes) and sorted(suffixes) == list(
            range(len(text) + 1)
        )
        expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
        assert burrows_wheeler.bounded_lcp_lengths(bwt, bound).tolist() == expected


@pytest.mark.parametrize("width", [1, 2, 7, 12, 24, 50, 200])
def test_anchor_depends_only_on_its_window(width):
    data = np.frombuffer(prose(0).encode(), np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(data, width)
    expected = [
        anchors.compute_window_anchors(window, width).item() for window in windows
    ]
    assert anchors.compute_window_anchors(data, width).tolist() == expected


def test_oversized_bucket_emits_all_shared_runs_and_flags_split_groups():
    tags = [1] + [7] * 30 + [1, 2, 7]
    runs = np.array(
        [(tag, row, 0, 5) for row, tag in enumerate(tags)], anchors._RUN_DTYPE
    )
    first_batch, last_batch = anchors._search_bucket(
        iter([runs[:31], runs[31:]]), most_held=20
    )
    assert first_batch[["row", "is_split"]].tolist() == [
        (row, True) for row in range(1, 31)
    ]
    assert last_batch[["row", "is_split"]].tolist() == [
        (0, False),
        (31, False),
        (33, True),
    ]


def test_digests_match_brute_force(spark, stored):
    passage = prose(100)
    long_text = prose(101, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        f"<{passage[:49]}>",
        f"[{passage[:50]}]",
    ]
    texts += [
        passage[:30],
        passage[30:60],
        passage[:50] + passage[100:150],
        prose(102) * 2,
    ]
    texts += ["é" * 40 + "ä", "é" * 40 + "ö", "x" * 30_000, "x" * 20_000]
    texts += [
        long_text,
        f"{long_text[5:90_000]}#{long_text[90_000:]}",
        f"{prose(103)}{long_text[8170:8220]}#",
    ]
    rows = [(3 * n - 20, text) for n, text in enumerate(texts)]
    folder = stored(documents=with_conflicting_columns(documents(spark, rows[::-1])))
    assert sorted(jobs.passage_removals(spark, folder).collect()) == [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_passage_removal(rows, 50)
    ]


def test_finds_all_matches_in_skewed_groups(spark, as_on_a_cluster):
    rng, original = random.Random(0), prose(0, 60)
    positions = [rng.randrange(len(original)) for _ in range(400)]
    texts = [f"{original[:pos]}{rng.choice('#%')}{original[pos:]}" for pos in positions]
    texts += [f"{prose(n, 1)}{'=' * 33}{prose(n % 9, 3)}" for n in range(3000)]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), 50, slice_bytes=4000)


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (prose(seed, 30) for seed in range(3))
    rows = [
        (None, a),
        (None, c),
        (1, a),
        (1, a),
        (1, b),
        (2, a),
        (2, a),
        (2, c),
        (3, c),
        (3, None),
    ]
    assert_matches_brute_force(spark, rows, 9)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
