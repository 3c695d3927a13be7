import gzip
from meterwell.plans.spark_apps.response_collection import (
    collect_response_files,
    count_samples_per_response,
)
from meterwell.plans.spark_apps.samples import UNREADABLE_RESPONSES
from meterwell.sources.response_files import QUARANTINED_LINES, ingest_response_files
from meterwell.sources.store import Store
from meterwell.sources.tables import read_table
from tests.rows import log4j, resource, values


def _write(path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_response_lines_are_fully_loaded_or_quarantined(spark, tmp_path, store_dir):
    # The truncated lines and type mismatches are synthetic test data.
    invalid_lines = [
        '{"response_id":3,"payload":[{"id":"1"},{"id":}',
        '{"response_id":4,"payload":{"error":"busy"}}',
        '{"response_id":5,"payload":}',
        '{"response_id":6,"payload":[{"memoryUsed":"lots"}]}',
        '{"response_id":7,"payload":[{"id":{"a":1}}]}',
        "no json at all",
    ]
    valid_lines = [
        '{"response_id":1,"payload":[{"id":"1","new":0},{}]}',
        '{"payload":[],"response_id":2}',
    ]
    _write(
        tmp_path / "endpoint=executors" / "poll.json",
        "\n".join(valid_lines + invalid_lines).encode(),
    )

    ingest_response_files(spark, str(tmp_path), store_dir)
    outcomes_df = ingest_response_files(spark, str(tmp_path), store_dir)

    assert values(outcomes_df, "response_id", "outcome", "elements") == [
        (None, "quarantined", None),
        (1, "loaded", 2),
        (2, "loaded", 0),
        *((response_id, "quarantined", None) for response_id in (3, 4, 5, 6, 7)),
    ]
    store = Store(spark, store_dir)
    assert values(store.read(QUARANTINED_LINES), "line") == [
        (line,) for line in sorted(invalid_lines)
    ]
    assert values(store.read("executors_responses"), "payload.id") == [
        ([],),
        (["1", None],),
    ]


def test_response_files_load_into_sample_tables_exactly_once(
    spark, empty_dir, tmp_path, store_dir
):
    def make_line(response_id: int, body: str) -> str:
        return f'{{"response_id":{response_id},"polled_at":"2025-03-25T10:00:00","payload":{body}}}'

    # The bodies with truncation, JSON injection and type mismatches are synthetic test data.
    valid_line = make_line(
        1, '[{"memoryUsed":5,"partitions":[{"memoryUsed":2},{"memoryUsed":3}]}]'
    )
    invalid_lines = [
        make_line(2, '[{"id"'),
        make_line(3, '[],"app_id":"x"'),
        make_line(4, '[{"name":true}]'),
    ]
    resources_df = read_table(spark, empty_dir, "resource_list")
    landing_dir = tmp_path / "landing"
    host_line = make_line(9, '[{"isDriverNode":"true","sampleMs":1}]')
    _write(landing_dir / "endpoint=hosts" / "0", host_line.encode())
    batches = [
        [valid_line, invalid_lines[0], "noise"],
        [valid_line, *invalid_lines, make_line(5, "[]")],
        [],
    ]
    for batch_id, lines in enumerate(batches):
        _write(landing_dir / "endpoint=rdds" / str(batch_id), "\n".join(lines).encode())
        collect_response_files(spark, str(landing_dir), resources_df, store_dir)

    store = Store(spark, store_dir)
    counts_df = count_samples_per_response(store, resources_df)
    assert values(counts_df, "response_id", "kind", "row_count", "memory_used") == [
        (1, "partition", 2, 5),
        (1, "rdd", 1, 5),
        *((response_id, "quarantined", 1, None) for response_id in (2, 3, 4)),
        (9, "host", 1, None),
    ]
    assert values(store.read(UNREADABLE_RESPONSES), "line") == [
        (line,) for line in invalid_lines
    ]
    assert values(store.read(QUARANTINED_LINES), "line") == [("noise",)]
