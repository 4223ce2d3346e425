import random
from fractions import Fraction

import pytest

from beatbook.operators.reshape import from_rows
from beatbook.operators.similar_sets import similar_sets
from beatbook.plans import cases
from tests.builders import make_incident
from tests.comparison import (
    assert_same_rows,
    max_operator_output_rows,
    measure_shuffle_writes,
)


def test_similar_sets_match_brute_force_across_set_sizes(spark):
    rng = random.Random(0)

    def make_random_sets():
        sizes = [rng.choice([3, 5, 9, 50, 66, 80]) for _ in range(120)]
        return {
            frozenset(rng.sample(range(size), size - rng.randrange(3)))
            for size in sizes
        }

    def format_set(items):
        return " ".join(map(str, sorted(items)))

    left = make_random_sets()
    right = make_random_sets()
    dfs = (
        from_rows(spark, [*zip(map(format_set, side))], "members string")
        for side in (left, right)
    )
    expected = [
        (format_set(a), format_set(b), len(a & b), len(a & b) / len(a | b))
        for a in left
        for b in right
        if len(a & b) >= 3 and len(a & b) / len(a | b) >= 0.75
    ]
    assert_same_rows(similar_sets(*dfs, Fraction(3, 4), 3).collect(), expected)


def test_similar_cases_are_ranked_by_similarity_then_latest_record(spark, tables):
    rows = [
        (1, "OP", "a  b"),
        (1, "OP", "c b"),
        (2, "OP", "a b c"),
        (2, None, None),
        (3, "OP", "a b"),
        (4, "AR", "a b"),
        (5, "AR", None),
        (5, "OP", "c c b a"),
        *((n, "AR", "a b c d") for n in (6, 7)),
        (8, "AR", "a b c e"),
        (9, "AR", "a b c d e"),
        (10, "AR", "a b C"),
    ]
    source = tables(
        incidents_old=[make_incident(n, status_cd=s, mocodes=m) for n, s, m in rows]
    )
    assert sorted(cases.similar_solved_cases(spark, source).collect()) == [
        (1, 1, 5, 3, 1.0),
        (1, 2, 8, 3, 0.75),
        (1, 3, 7, 3, 0.75),
    ]


def test_many_similar_cases_do_not_produce_full_cross_product(spark, tables):
    rows = [
        make_incident(
            n, status_cd="OP" if n < 200 else "AR", mocodes=f"a b c d e f own{n}"
        )
        for n in range(400)
    ]
    result = cases.similar_solved_cases(spark, tables(incidents_old=rows))
    expected = [
        (n, rank, 400 - rank, 6, 0.75) for n in range(200) for rank in (1, 2, 3)
    ]
    assert sorted(result.collect()) == expected
    assert max_operator_output_rows(result) <= 10 * len(rows)


@pytest.mark.parametrize(
    "n, similarity, shared", [(3, 0.75, 3), (2, 0.5, 1), (5, 0.9, 4)]
)
def test_similar_cases_match_brute_force_across_set_sizes(
    spark, tables, n, similarity, shared
):
    rng = random.Random(0)
    sizes = [rng.randrange(4, 18) for _ in range(500)]
    code_sets = [
        set(rng.sample(range(size), size - rng.randrange(4))) for size in sizes
    ]
    rows = [
        make_incident(
            dr_no,
            status_cd="AR" if dr_no % 2 else "OP",
            mocodes=" ".join(map(str, codes)),
        )
        for dr_no, codes in enumerate(code_sets)
    ]
    expected = []
    for dr_no in range(0, len(code_sets), 2):
        pairs = [
            (
                len(code_sets[dr_no] & codes) / len(code_sets[dr_no] | codes),
                solved_no,
                len(code_sets[dr_no] & codes),
            )
            for solved_no, codes in enumerate(code_sets)
            if solved_no % 2
        ]
        matches = sorted(
            (p for p in pairs if p[0] >= similarity and p[2] >= shared), reverse=True
        )
        expected += [
            (dr_no, rank, p[1], p[2], p[0])
            for rank, p in enumerate(matches[:n], start=1)
        ]
    result = cases.similar_solved_cases(
        spark, tables(incidents_old=rows), n, similarity, shared
    )
    assert_same_rows(result.collect(), expected)


def test_subsets_are_enumerated_after_shuffle(spark, as_on_a_cluster):
    rng = random.Random(0)
    sets = [" ".join(map(str, rng.sample(range(1000), 8))) for _ in range(1000)]
    left, right = (
        from_rows(spark, [*zip(side)], "members string") for side in (sets, sets[:200])
    )
    result = []
    shuffle_writes = measure_shuffle_writes(
        spark,
        lambda: result.extend(similar_sets(left, right, Fraction(3, 4), 3).collect()),
    )
    assert_same_rows(result, [(members, members, 8, 1.0) for members in sets[:200]])
    # An 8-element set has 37 subsets of size 6 or more, but they share only 6 distinct prefixes.
    assert 0 < shuffle_writes.rows < 12 * 1200


def test_similar_cases_are_found_for_common_and_rare_prefixes(
    spark, tables, as_on_a_cluster
):
    codes = [f"a b c{n} d{n}" if n % 2 else f"a{n} b{n} c{n} d{n}" for n in range(3000)]
    rows = [
        make_incident(n, status_cd="OP", mocodes=mocodes)
        for n, mocodes in enumerate(codes)
    ]
    rows += [
        make_incident(n + 5000, status_cd="AR", mocodes=codes[n] + " e")
        for n in range(100)
    ]
    result = cases.similar_solved_cases(spark, tables(incidents_old=rows)).collect()
    assert sorted(result) == [(n, 1, n + 5000, 4, 0.8) for n in range(100)]


def test_codes_of_single_row_closed_cases_are_not_shuffled(spark, tables):
    # Use synthetic random codes so that compression can't hide them in the shuffle size.
    codes = [random.Random(n).randbytes(500).hex(" ", 50) for n in range(2000)]
    rows = [
        make_incident(n, status_cd="CO", mocodes=mocodes)
        for n, mocodes in enumerate(codes)
    ]
    source = tables(incidents_old=rows)
    shuffle_writes = measure_shuffle_writes(
        spark, lambda: cases.similar_solved_cases(spark, source).collect()
    )
    assert 0 < shuffle_writes.size < sum(map(len, codes)) / 10


def test_case_rows_are_merged_across_shards_including_null_keys(spark, tables):
    old = [(None, "OP", "a b"), (1, "OP", " c b  a a"), (2, "AR", "a"), (3, "OP", None)]
    new = [
        (None, "OP", "c"),
        (2, "CO", "b c"),
        (4, None, "a b c"),
        *[(5, "OP", "a b c")] * 2,
    ]
    old, new = (
        [make_incident(n, status_cd=s, mocodes=m) for n, s, m in rows]
        for rows in (old, new)
    )
    result = cases.similar_solved_cases(
        spark, tables(incidents_old=old, incidents_new=new)
    )
    assert_same_rows(result.collect(), [(n, 1, 2, 3, 1.0) for n in (None, 1, 5)])
    assert cases.similar_solved_cases(spark, tables()).collect() == []
