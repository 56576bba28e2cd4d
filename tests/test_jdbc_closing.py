"""The closing transaction of a database append, against a stand-in that records the statements it is given."""

import pytest

from starmart.sources.jdbc import move_staged


class Recorder:
    """Stands in for a DB-API connection and its cursor; every staging table holds ``staged`` rows."""

    def __init__(self, staged, fails_at=None):
        self.staged, self.fails_at, self.log = staged, fails_at, []

    def cursor(self):
        return self

    def execute(self, statement):
        self.log.append(" ".join(statement.split()[:3]))
        if self.fails_at and statement.startswith(self.fails_at):
            raise OSError("connection lost")

    def fetchone(self):
        return (self.staged,)

    def commit(self):
        self.log.append("commit")

    def rollback(self):
        self.log.append("rollback")

    def close(self):
        pass


ROWS = {"location_dim": 3, "date_dim": 3, "observation_fact": 3}


def test_all_tables_move_in_one_transaction_dimensions_first():
    db = Recorder(staged=3)
    move_staged(db, ROWS, "r1")
    moved = db.log[:db.log.index("commit")]
    assert [s for s in moved if s.startswith("INSERT")] == [f"INSERT INTO {name}" for name in ROWS]
    assert db.log[len(moved):] == ["commit", *(f"DROP TABLE {name}_r1" for name in ROWS), "commit"]


@pytest.mark.parametrize("db, error", [(Recorder(staged=4), ValueError), (Recorder(3, "INSERT INTO observation"), OSError)])
def test_a_failure_or_rows_staged_twice_change_nothing(db, error):
    with pytest.raises(error):
        move_staged(db, ROWS, "r1")
    assert db.log[-1] == "rollback" and "commit" not in db.log and not any(s.startswith("DROP") for s in db.log)
