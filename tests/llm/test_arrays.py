"""The NumPy helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import EDGE_CASE_TEXTS, words_of
from trendlens.llm.arrays import KeySet, reduce_by_key, stable_argsort
from trendlens.llm.hash_arrays import MappedTables, encode_range
from trendlens.llm.packets import Groups, unpack
from trendlens.llm.words import VERBATIM, Words, chunks

KEYS = st.lists(
    st.integers(0, 2**63 - 1) | st.integers(2**63 - 9, 2**63 - 1) | st.integers(0, 9)
)


@settings(deadline=None)
@given(KEYS)
def test_sort_order_is_the_stable_argsort(values):
    values = np.array(values, np.int64)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()


@settings(deadline=None)
@given(KEYS, KEYS)
def test_a_key_set_finds_exactly_its_keys(keys, wanted):
    found, places = KeySet(np.array(sorted(keys), np.int64)).find(
        np.array(wanted, np.int64)
    )
    expected = [
        (index, sorted(keys).index(key))
        for index, key in enumerate(wanted)
        if key in keys
    ]
    assert list(zip(found, places)) == expected


def test_records_with_one_key_but_different_identities_stay_apart():
    records = {
        "key": np.array([5, 5, 5, 1]),
        "check": np.array([1, 2, 1, 0]),
        "n": np.array([1, 10, 100, 7]),
    }
    totals, groups = reduce_by_key(records, {"n": np.add})
    assert totals["n"].tolist() == [7, 101, 10] and groups.tolist() == [1, 2, 1, 0]


@settings(deadline=None)
@given(st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text("ab \n\x00é", max_size=60)))
def test_words_hash_alike_exactly_when_they_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], VERBATIM)
    expected = [word for text in texts for word in words_of(text)]
    assert np.diff(words.bounds).tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(words.hashes(), expected)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


def test_chunks_keep_every_text_whole_and_in_order():
    parts = list(chunks([pa.array(EDGE_CASE_TEXTS * 2)], chunk_bytes=100))
    assert (
        len(parts) > 4
        and [text for part in parts for text in part.to_pylist()] == EDGE_CASE_TEXTS * 2
    )


def test_packets_bring_every_record_to_its_target():
    random = np.random.default_rng(0)
    for size in (0, 1, 9000):
        records = {
            "key": random.integers(2**40, size=size),
            "signed": random.integers(-9, 9, size),
        }
        records["zero"] = np.zeros(size, np.int64)
        packets = Groups(3).pack(records, records["key"] % 3)
        unpacked = unpack(packets, list(records))
        assert sorted(zip(*unpacked.values())) == sorted(zip(*records.values()))
        assert (
            unpacked["key"] % 3 == np.repeat(packets["target"], packets["size"])
        ).all()
    nothing = np.zeros(3, np.int64)
    assert unpack(Groups(1).pack({"key": nothing}, nothing), ["key"])[
        "key"
    ].tolist() == [0, 0, 0]


def test_mapped_tables_return_stored_values_and_zeros_for_other_keys(tmp_path):
    random = np.random.default_rng(1)
    keys = np.sort(random.integers(2**63, size=50_000))
    values = random.integers(1, 10**12, size=len(keys)) >> random.integers(
        40, size=len(keys)
    )
    halves = [keys < 2**62, keys >= 2**62]
    rows = [
        encode_range("t", 2, keys[half], {"v": values[half]}, np.array([half.sum()]))
        for half in halves
    ]
    (tmp_path / "part-0").write_bytes(
        b"".join(row["content"][0].as_py() + b"\n" for row in rows)
    )
    tables = MappedTables(str(tmp_path))
    assert (tables.look_up("t", keys[::-1], ["v"])["v"] == values[::-1]).all()
    absent = np.append(random.integers(2**63, size=50_000), [0, 2**63 - 1])
    assert not tables.look_up("t", absent, ["v"])["v"].any()
    assert tables.summary("t", 1).tolist() == [50_000]
