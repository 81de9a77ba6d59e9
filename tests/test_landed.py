"""Landed JSON lines followed as a stream; all lines are made up for the test."""

import json

from opslog.streaming.landed import landed_lines, start_landed_stream

DAMAGED = ['{"seq": 1, "id": "cut', "[]", '[{"seq": 1}]', "7", "null", "{", '{"seq": 8} {"seq": 9}', '{"seq": 8}, {"seq": 9}', '{"seq": 8} x']


def land(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def record(seq, **more):
    return json.dumps({"seq": seq, "id": f"m{seq}", "date_gst": "2026-05-01 10:00", "summary": f"crane {seq}"} | more)


def table(spark, out, name):
    return spark.read.parquet(f"{out}/{name}").collect()


def test_landed_files(spark, tmp_path):
    folder, out, state = tmp_path / "in", f"{tmp_path}/out", tmp_path / "state"

    def follow():
        start_landed_stream(landed_lines(spark, str(folder), 1), out, str(state), None)

    land(folder / "a/1.jsonl", [record(5), DAMAGED[0], record(3, summary=None, id=None, request_id="r"), "", record(3, sender='}{"')])
    land(folder / "a/b/2.jsonl", [*DAMAGED[1:], record(9, unknown={"x": [1]}, top_keywords=["a"])])
    follow()
    first = {(r.seq, r.id): r.vec_id for r in table(spark, out, "messages")}
    assert set(first) == {(5, "m5"), (3, "r"), (3, "m3"), (9, "m9")} and sorted(first.values()) == [0, 1, 2, 3]
    assert sorted(r.line for r in table(spark, out, "damaged")) == sorted(DAMAGED)
    assert all(r.file.endswith(("1.jsonl", "2.jsonl")) for r in table(spark, out, "damaged"))

    for name in ("1", ".1.crc"):        # as if the second batch had been cut off before its end
        (state / "commits" / name).unlink()
    land(folder / "c/3.jsonl", [record(1), record(2)])
    follow()
    again = {(r.seq, r.id): r.vec_id for r in table(spark, out, "messages")}
    assert again == first | {(1, "m1"): again[1, "m1"], (2, "m2"): again[2, "m2"]}
    assert sorted(again.values()) == sorted(r.vec_id for r in table(spark, out, "vectors")) == list(range(6))
    assert len(table(spark, out, "damaged")) == len(DAMAGED)
