"""Test message serialization, shard routing, word block tokenization and rebatching."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.parcels import pack, unpack
from fleetlake.llm.post import MAIL, MessageBatch, ShardRouter
from fleetlake.llm.words import WordBlock
from fleetlake.llm.workers import to_list_array, rebatch_by_size, ship_package
from tests.llm.support import EDGE_CASE_TEXTS, split_words

KEYS = st.integers(0, 2**63 - 1)
property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(st.lists(st.lists(KEYS) | st.lists(KEYS).map(sorted), max_size=4))
def test_pack_unpack_round_trip(columns):
    arrays = [np.array(column, np.int64) for column in columns]
    assert [column.tolist() for column in unpack(pack(*arrays))] == columns


@pytest.mark.parametrize(("hops", "fan_out"), [(1, 64), (2, 8), (3, 4)])
def test_responses_align_with_keys_and_fan_out_bounds_message_count(
    spark, hops, fan_out
):
    router = ShardRouter(64, hops, fan_out)

    def generate_keys(sender):
        return np.sort(np.random.default_rng(sender).integers(0, 2**63, 300))

    def send_requests(batches):
        senders = (sender for batch in batches for sender in batch["id"].to_pylist())
        return (router.scatter(sender, generate_keys(sender)) for sender in senders)

    def handle_requests(messages):
        request_batch = MessageBatch.opened(messages)
        (keys,) = request_batch.columns
        assert set(router.owners(keys)) == set(messages["receiver"].to_pylist())
        return pa.table(
            router.reply(
                request_batch, to_list_array(np.repeat(keys, keys % 3), keys % 3)
            )
        )

    def verify_responses(messages):
        keys = generate_keys(messages["receiver"][0].as_py())
        lengths, values = MessageBatch.opened(messages).columns
        is_correct = (
            np.array_equal(values, np.repeat(keys, lengths))
            and (lengths == keys % 3).all()
        )
        return pa.table({"right": [bool(is_correct)], "parcels": [len(messages)]})

    ship_package(spark)
    requests = spark.range(0, 64 << 33, 1 << 33).mapInArrow(send_requests, MAIL)
    responses = router.delivered(requests).applyInArrow(handle_requests, MAIL)
    rows = (
        router.delivered(responses)
        .applyInArrow(verify_responses, "right boolean, parcels long")
        .collect()
    )
    assert len(rows) == 64 and all(row.right and row.parcels <= fan_out for row in rows)


@property_test_settings
@given(
    st.lists(
        st.text(" \t\n\x0b\x1c\xa0aAbÉé") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        min_size=1,
    )
)
def test_word_block_assigns_same_id_to_equal_words(texts):
    block = WordBlock.of_texts(pa.chunked_array([texts], pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert block.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, block.tokens))) == len(set(expected)) == len(block.words)
    )


def test_rebatch_by_size_splits_when_limit_is_reached():
    batches = [pa.record_batch({"size": sizes}) for sizes in ([4, 4], [2, 50, 1, 9, 3])]
    tables = rebatch_by_size(batches, "size", 10)
    assert [table["size"].to_pylist() for table in tables] == [
        [4, 4, 2],
        [50],
        [1, 9],
        [3],
    ]
