import hashlib

import duckdb
from pyspark.sql.functions import lit

from shortlist.llm import exact_copies, queries
from shortlist.llm.cuckoo import CuckooFilter
from shortlist.llm.exact_copies import DigestIndex, drop_duplicates, find_duplicates


def make_digests(numbers) -> list[bytes]:
    return [hashlib.sha256(str(number).encode()).digest() for number in numbers]


def test_cuckoo_filter_resizes_and_deletes_without_false_negatives():
    cuckoo_filter = CuckooFilter()
    keys = make_digests(range(20_000))
    initial_size = len(cuckoo_filter.table)
    assert sum(map(cuckoo_filter.insert, keys)) < 10
    assert initial_size < 20_000 <= len(cuckoo_filter.table) <= 4 * 20_000 and all(
        map(cuckoo_filter.insert, keys)
    )
    for key in [*keys[::2], *make_digests(range(-20_000, 0))]:
        cuckoo_filter.delete(key)
    restored = CuckooFilter(cuckoo_filter.table.tobytes())
    assert (
        all(key in restored for key in keys[1::2])
        and sum(key in restored for key in keys[::2]) < 10
    )


def test_digests_with_same_fingerprint_are_deleted_independently():
    cuckoo_filter, (a, b) = CuckooFilter(), (bytes([k]) + bytes(31) for k in (1, 2))
    assert (cuckoo_filter.insert(a), cuckoo_filter.insert(b)) == (False, True)
    cuckoo_filter.delete(a)
    assert b in cuckoo_filter
    cuckoo_filter.delete(b)
    assert b not in cuckoo_filter


def test_digest_index_tracks_inserts_and_deletes(spark):
    def make_digest_df(numbers):
        return spark.createDataFrame(
            [(digest,) for digest in [*make_digests(numbers), None]], "digest binary"
        )

    def collect_digests(df):
        return {bytes(row.digest) for row in df.collect()}

    initial_index, hits = DigestIndex.empty(spark, 0).insert(
        make_digest_df([*range(300), 7, 7])
    )
    assert collect_digests(hits) == set(make_digests([7]))
    updated_index, hits = initial_index.delete(make_digest_df(range(100))).insert(
        make_digest_df([5, 150, 900])
    )
    assert collect_digests(hits) == set(make_digests([150]))
    assert collect_digests(
        updated_index.probe(make_digest_df([4, 5, 299, 900, 901]))
    ) == set(make_digests([5, 299, 900]))
    assert collect_digests(initial_index.probe(make_digest_df([4, 900]))) == set(
        make_digests([4])
    )


def test_deduplication_handles_edge_cases(table):
    docs = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "A"),
        (3, "a "),
        (4, None),
        (5, ""),
        (None, "a"),
        (None, "z"),
    ]
    docs += [
        (6, "x" * 2_000_000),
        (7, "x" * 2_000_000),
        *((100 + k, "hot") for k in range(900)),
    ]
    rows = (
        find_duplicates(table(docs))
        .select("doc_id", "keep_id", "group_size", "kept")
        .collect()
    )
    expected = [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (2, 2, 4, True),
        (3, 3, 1, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
    ]
    expected += [
        (5, 5, 2, True),
        (None, 2, 4, False),
        (None, None, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
    ]
    expected += [(100 + k, 999, 900, k == 899) for k in range(900)]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)

    deduplicated_df = drop_duplicates(table(docs))
    assert (
        deduplicated_df.columns == table(docs).columns and deduplicated_df.count() == 7
    )
    assert find_duplicates(table([])).count() == 0


def test_hash_collisions_do_not_merge_distinct_texts(table, monkeypatch):
    monkeypatch.setattr(exact_copies, "text_digest", lambda: lit(bytes(32)))
    rows = find_duplicates(table([(1, "a"), (2, "b"), (3, "a")])).collect()
    assert {row.doc_id: row.keep_id for row in rows} == {1: 3, 2: 2, 3: 3}


def test_duplicate_groups_match_duckdb_on_generated_documents(spark, generated_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{generated_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_copy_groups(spark, generated_dir).collect())
    ) == sorted(expected)
