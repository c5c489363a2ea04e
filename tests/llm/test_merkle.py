import hashlib
from collections import Counter

import pytest

from seasonbook.llm.merkle import build_manifest
from seasonbook.llm.queries import manifest_audit
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.plan_checks import get_physical_plan, with_settings

pytestmark = pytest.mark.side_by_side


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_and_proof(nodes, index, fanout):
    """Return the Merkle root and the sibling hashes on the path to it from the leaf at `index`."""
    path = []
    while len(nodes) > 1:
        start = index - index % fanout
        path.append(
            ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + fanout]))
        )
        nodes = [
            digest(*nodes[offset : offset + fanout])
            for offset in range(0, len(nodes), fanout)
        ]
        index //= fanout
    return nodes[0], path


def brute_force_proofs(rows, fanout):
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, leaf_hash(row))
    )
    trees = [
        [(row[0], leaf_hash(row)) for row in sorted_rows if row[3] == source]
        for source in sources
    ]
    subroots = [
        compute_root_and_proof([leaf for _, leaf in tree], 0, fanout)[0]
        for tree in trees
    ]
    for tree_index, tree in enumerate(trees):
        root, upper_path = compute_root_and_proof(subroots, tree_index, fanout)
        for leaf_index, (doc_id, leaf) in enumerate(tree):
            subroot, lower_path = compute_root_and_proof(
                [leaf for _, leaf in tree], leaf_index, fanout
            )
            yield doc_id, leaf, subroot, root, (*lower_path, *upper_path)


def make_corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return [
        (9 - index, f"Text {index}", "en", source, 6)
        for index, source in enumerate(sources)
    ]


@pytest.mark.parametrize("fanout", [3, 16])
def test_proofs_match_brute_force_for_full_and_partial_trees(spark, fanout):
    # In UTF-16, the emoji would sort before the ligature.
    sizes = {None: 2, "": 1, "Z": 16, "a": 17, "hot": 257, "ﬁ": 27, "🏀": 28}
    rows = make_corpus(sizes | {f"lone {index}": 1 for index in range(9)})
    edge_cases = [
        (n, text, None, "odd", None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(0, 100_000)])
    ]
    rows += [
        *edge_cases,
        edge_cases[0],
        (1, "a reused id", "-", "odd", -1),
        (None, "no id", "", "odd", 0),
    ]

    manifest = build_manifest(documents(with_settings(spark, {}), rows), fanout=fanout)
    proofs_df = manifest.proofs()
    expected = Counter(brute_force_proofs(rows, fanout))
    assert (
        Counter((*row[:4], tuple(map(tuple, row.path))) for row in proofs_df.collect())
        == expected
    )
    assert {manifest.root()} == {root for _, _, _, root, _ in expected}
    assert "NestedLoop" not in get_physical_plan(
        proofs_df
    ) and "Cartesian" not in get_physical_plan(proofs_df)


def test_audit_fails_only_modified_or_missing_rows(spark):
    rows = [
        *make_corpus({"a": 20, "b": 1}),
        (5, "a reused id", "en", "a", 1),
        (None, "x", "en", "a", 1),
    ]
    changes = {0: (9, "text 0", "en", "a", 6), 1: (8, "Text 1", None, "a", 6), 2: None}
    tampered_rows = [
        new_row
        for index, row in enumerate(rows)
        if (new_row := changes.get(index, row))
    ]
    audit = manifest_audit(
        documents(spark, rows), documents(spark, tampered_rows * 2)
    ).collect()

    failed = {row.doc_id: row.folded_root for row in audit if row.verified is not True}
    assert (len(audit), failed.keys(), failed[7]) == (len(rows), {9, 8, 7}, None)
    paths = {leaf: path for _, leaf, _, _, path in brute_force_proofs(rows, 16)}
    assert all(
        row.proof_sha256 == digest(*map("".join, paths[row.leaf])) for row in audit
    )
    assert failed[9] == next(brute_force_proofs([changes[0], *rows[1:]], 16))[3]


def test_single_row_root_equals_leaf_hash(spark):
    df = documents(spark, rows := make_corpus({"a": 1}))
    leaf = leaf_hash(rows[0])
    assert manifest_audit(df, df).collect() == [
        (9, leaf, leaf, leaf, digest(), leaf, True)
    ]


def test_empty_corpus_has_no_root(spark):
    manifest = build_manifest(empty_df := documents(spark, []))
    assert (manifest.root(), manifest.audit(empty_df).collect()) == (None, [])
