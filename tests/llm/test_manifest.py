"""The Merkle manifest against a plain tree built in memory."""

from hashlib import sha256

from pyspark.sql import functions as F

from basketry.llm import manifest


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def levels_of(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def path_in(levels, place):
    path = []
    for digests in levels[:-1]:
        first = place // 16 * 16
        run = digests[first : first + 16]
        path.append(("".join(run[: place - first]), "".join(run[place - first + 1 :])))
        place //= 16
    return path


def expected_proofs(rows):
    """(doc_id, leaf, subroot, root, proof digest, folded root, verified) of (doc_id, source, digest, presented)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0], r[2])) for s in sources}
    trees = {s: levels_of([r[2] for r in of[s]]) for s in sources}
    top = levels_of([trees[s][-1][0] for s in sources])
    for k, s in enumerate(sources):
        for i, (doc_id, _, leaf, presented) in enumerate(of[s]):
            path, digest = path_in(trees[s], i) + path_in(top, k), presented
            for before, after in path:
                digest = joined(before, digest, after)
            proof = joined(*(side for sides in path for side in sides))
            yield doc_id, leaf, trees[s][-1][0], top[-1][0], proof, digest, digest == top[-1][0]


def test_proofs_equal_a_plain_tree(spark):
    # The large source fills 17 blocks, so that two levels lie above them.
    sizes = {None: 1, "": 2, "one": 1, "sixteen": 16, "over": 17, "large": 66_000, "é": 33}
    sizes |= {f"s{i}": 1 for i in range(12)}  # more sources than one run holds
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            doc_id += 1
            digest = joined(str(doc_id))
            rows.append((doc_id, source, digest, joined("altered") if doc_id % 7 == 0 else digest))
    rows.append(rows[-1])  # a repeated row
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, digest string, presented string")
    frame = frame.withColumn("tree", F.lit("x")).withColumn("place", F.lit(0))  # clashing names
    got = manifest.prove(manifest.build(frame.repartition(5)))
    assert sorted(map(tuple, got.collect())) == sorted(expected_proofs(rows))


def test_one_document_and_none(spark):
    schema = "doc_id bigint, source string, digest string, presented string"
    leaf = joined("a")
    one = manifest.prove(manifest.build(spark.createDataFrame([(1, None, leaf, leaf)], schema))).collect()
    assert list(map(tuple, one)) == [(1, leaf, leaf, leaf, joined(), leaf, True)]
    empty = manifest.build(spark.createDataFrame([], schema))
    assert empty.root is None and manifest.prove(empty).collect() == []


def test_leaf_digest_tells_nulls_and_lengths_apart(spark):
    rows = [(1, None, "é"), (1, "", "é"), (1, "-", "é"), (None, "1", "2:é")]
    got = spark.createDataFrame(rows, "a int, b string, c string").select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c")))
    assert [r[0] for r in got.collect()] == [joined(t) for t in ("1:1-2:é", "1:10:2:é", "1:11:-2:é", "-1:14:2:é")]
