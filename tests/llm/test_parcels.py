import numpy as np
import pyarrow as pa
import pytest

from poiscape.llm import parcels
from poiscape.llm.array_files import compress_matrix, decompress_matrix
from poiscape.llm.parcels import SHUFFLE_BLOCK_SCHEMA, ShuffleRouter, unpack_records


@pytest.mark.parametrize(
    "least, largest", [(0, 1), (-3, 255), (7, 7), (0, 256), (5, 2**62)]
)
@pytest.mark.parametrize("n", [0, 7, 70_000])
def test_matrix_compression_is_lossless(least, largest, n):
    columns = np.random.default_rng(1).integers(least, largest + 1, size=(n, 3)).T
    assert np.array_equal(decompress_matrix(compress_matrix(columns)), columns)


@pytest.mark.parametrize("n_receivers", [143, 14_300, 143_000, 30_000_000])
def test_shuffle_blocks_per_sender_are_bounded_by_fan_out(n_receivers):
    records = np.random.default_rng(2).integers(n_receivers, size=(2, 200_000))
    blocks = ShuffleRouter(n_receivers, n_receivers, lambda records: records[1]).send(
        records, sender=0
    )
    assert (
        len(blocks) <= parcels.FAN_OUT
        and unpack_records(pa.table(blocks)).shape == records.shape
    )


def test_skewed_receiver_is_salted_across_lanes(monkeypatch):
    monkeypatch.setattr(parcels, "LANE_RECORDS", 900)
    receivers = np.where(np.arange(900) % 3 == 0, 0, np.arange(900) % 90)
    router = ShuffleRouter(90, 90, lambda records: records[0])
    blocks = pa.concat_batches(
        [router.send(receivers[np.newaxis], sender) for sender in range(90)]
    )
    lanes = pa.table(blocks).group_by(["goal", "lane"]).aggregate([("records", "list")])
    lane_sizes = [
        unpack_records(pa.table({"records": lane.values})).size
        for lane in lanes["records_list"]
    ]
    assert sum(lane_sizes) == 90 * 900 and max(lane_sizes) < 3 * 900


def test_multi_stage_shuffle_delivers_all_records_in_order(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    monkeypatch.setattr(parcels, "LANE_RECORDS", 500)
    router = ShuffleRouter(50, 50, lambda records: records[0])

    def emit_blocks(batches):
        for sender in (
            sender_id for batch in batches for sender_id in batch["id"].to_pylist()
        ):
            offsets = np.arange(500)
            yield router.send(
                np.stack([offsets * 7 % 50, np.full(500, sender), offsets]), sender
            )

    blocks = router.delivered(
        spark.range(50).mapInArrow(emit_blocks, SHUFFLE_BLOCK_SCHEMA)
    ).toArrow()
    assert len(blocks) < 50 * 50 / 5
    received = {}
    for row in range(len(blocks)):
        for receiver, sender, offset in unpack_records(blocks.slice(row, 1)).T.tolist():
            assert receiver == blocks["goal"][row].as_py()
            received.setdefault((sender, receiver), []).append(offset)
    assert received == {
        (sender, receiver): [
            offset for offset in range(500) if offset * 7 % 50 == receiver
        ]
        for sender, receiver in np.ndindex(50, 50)
    }
