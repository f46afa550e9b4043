"""Facts of files that are updated in place."""

from __future__ import annotations

import datetime as dt

import pytest

from starledger.sinks.refresh import RefreshedExpenses

HEADER = ["Type", "TransactionDate", "Payment"]
RENT, FUEL, TAX = (["rent", "2024-01-05", "1"], ["fuel", "2024-01-06", "2"], ["tax", "2024-01-07", "3"])


def _fetch(src_id, file, branch, day, status=200):
    return {"src_id": src_id, "run_id": src_id, "uri": file, "Branch_ID": branch, "kind": "expense",
            "fetched_at": dt.datetime(2024, 3, day), "http_status": status}


FETCHES = [_fetch(1, "a", 7, 1), _fetch(2, "b", 7, 1), _fetch(3, "c", 8, 1), _fetch(4, "a", 7, 2), _fetch(5, "c", 8, 2, 500), _fetch(6, "b", 7, 3)]
SHEETS = {1: [HEADER, RENT, FUEL], 2: [HEADER, RENT, TAX], 3: [HEADER, RENT], 4: [HEADER, FUEL], 6: [HEADER]}


def _seen(facts):
    return sorted((r.src_id, r.row_no, r.Branch_ID, r.Expense_Name) for r in facts.read().collect())


def test_a_new_fetch_replaces_the_facts_of_its_file(spark, build_tables, tmp_path, monkeypatch):
    facts = RefreshedExpenses(spark, f"{tmp_path}/facts")
    assert _seen(facts) == []
    facts.refresh(*build_tables(FETCHES[:3], SHEETS))
    assert _seen(facts) == [(1, 1, 7, "Rent"), (1, 2, 7, "Fuel"), (2, 2, 7, "Tax"), (3, 1, 8, "Rent")]
    # The rent of file b was a copy of a row that file a no longer holds; the failed fetch changes nothing.
    after = [(2, 1, 7, "Rent"), (2, 2, 7, "Tax"), (3, 1, 8, "Rent"), (4, 1, 7, "Fuel")]
    append = facts.log.append
    with monkeypatch.context() as stopped:
        stopped.setattr(facts.log, "append", lambda rows: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            facts.refresh(*build_tables(FETCHES[:5], SHEETS))
    assert len(_seen(facts)) == 4 and (1, 1, 7, "Rent") in _seen(facts)
    facts.log.append = append
    facts.refresh(*build_tables(FETCHES[:5], SHEETS))
    assert _seen(facts) == after
    versions = facts.log.read().select("version").distinct().count()
    facts.refresh(*build_tables(FETCHES[:5], SHEETS))  # nothing new
    assert facts.log.read().select("version").distinct().count() == versions and _seen(facts) == after
    facts.refresh(*build_tables(FETCHES, SHEETS))  # file b is empty now
    assert _seen(facts) == [(3, 1, 8, "Rent"), (4, 1, 7, "Fuel")]
    assert sorted(r.Expense_Name for r in facts.types.read().collect()) == ["Fuel", "Rent", "Tax"]
    assert facts.dates.read().count() == 3
