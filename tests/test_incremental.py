"""Updates of stored documents by their differences, on rows made up for the tests."""

import json
from collections import Counter

import pytest

from slotcast.context import RunContext
from slotcast.jobs import incremental
from slotcast.jobs.incremental import comparable_documents, read_documents, update_documents
from tests.rows import catalog

SLOTS = [dict(slot_id=i, start_dt="20240101000000", end_dt="20240131000000", ext_info='{"nudge_date": "x"}') for i in (1, 2, 3)]
CTX = RunContext.of("2024-01-10 09:00:00", 0)


def contents(docs):
    """What documents say, without the stamps of their run."""
    out = []
    for r in docs.collect():
        doc = json.loads(r.doc)
        del doc["@timestamp"], doc["nudge_date"]
        out.append(json.dumps(doc, sort_keys=True))
    return Counter(out)


def test_only_differences_are_written(spark, scratch):
    def build(slots, links, hours=0):
        return comparable_documents(catalog(spark, slots, slot_seg=links), CTX.shifted(hours=hours))

    def update(frame):
        return sorted((r.change, r.slot_id) for r in update_documents(spark, frame, scratch, "docs").collect())

    links = [(1, 1), (1, 1), (2, 1), (3, 1)]
    assert update(build(SLOTS, links)) == [("add", 1), ("add", 1), ("add", 2), ("add", 3)]
    assert update(build(SLOTS, links, hours=4)) == []
    edited = [SLOTS[0], dict(SLOTS[1], icon_id="IC9"), SLOTS[2]]
    later = build(edited, [(1, 1), (2, 1), (3, 1), (3, 1), (3, 3)], hours=5)
    assert update(later) == [("add", 2), ("add", 3), ("add", 3), ("remove", 1), ("remove", 2)]
    stored = read_documents(spark, scratch, "docs")
    assert contents(stored) == contents(later)
    stamps = Counter((r.slot_id, json.loads(r.doc)["@timestamp"][11:13]) for r in stored.collect())
    assert stamps == {(1, "09"): 1, (2, "14"): 1, (3, "09"): 1, (3, "14"): 2}
    assert update(build(SLOTS, links)) == [("add", 1), ("add", 2), ("remove", 2), ("remove", 3), ("remove", 3)]
    assert update(build([], [])) == [("remove", 1), ("remove", 1), ("remove", 2), ("remove", 3)]
    assert read_documents(spark, scratch, "docs").count() == 0


def test_update_on_an_outdated_state_is_refused(spark, scratch, monkeypatch):
    frame = comparable_documents(catalog(spark, SLOTS, slot_seg=[(1, 1)]), CTX)
    whole = incremental.add_record

    def late(session, folder, change):
        whole(session, folder, lambda _: {"parts": [], "removed": []})
        return whole(session, folder, change)

    monkeypatch.setattr(incremental, "add_record", late)
    with pytest.raises(incremental.ChangedMeanwhile):
        update_documents(spark, frame, scratch, "docs")
