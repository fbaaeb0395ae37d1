from __future__ import annotations

from tillroll.sources import journal
from tillroll.sources.journal import Journal


def test_latest_ignores_partially_written_record(spark, tmp_path):
    assert Journal(spark, str(tmp_path / "absent")).latest() == {}
    Journal(spark, str(tmp_path)).append(state="whole")
    (tmp_path / "crashed.draft").write_text('{"state": "ha')
    assert Journal(spark, str(tmp_path)).latest() == {"state": "whole", "number": 1}


def test_job_prunes_only_its_own_old_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(journal, "OWN_RECORDS_KEPT", 2)
    Journal(spark, str(tmp_path)).append()
    active_journal = Journal(spark, str(tmp_path))
    for _ in range(10):
        active_journal.append()
    assert sorted(int(record_path.stem) for record_path in tmp_path.glob("*.json")) == [
        1,
        10,
        11,
    ]
    assert active_journal.latest() == {"number": 11}
