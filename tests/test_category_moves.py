"""Category moves of customers as their state changes."""

from __future__ import annotations

import pandas as pd

from loanrisk.streaming.landing import CategoryMoves


class _Handle:
    """A state in memory that counts how often it is read."""

    value, reads = None, 0

    def getValueState(self, name, schema):
        return self

    def get(self):
        self.reads += 1
        return self.value

    def update(self, value):
        self.value = value


def _moves(processor, *rows):
    new = pd.DataFrame(rows, columns=["customer_id", "overall_risk_category", "total_loans", "batch_id"])
    moves = pd.concat(processor.handleInputRows((0,), iter([new.iloc[:1], new.iloc[1:]]), None))
    return sorted(moves.itertuples(index=False, name=None))


def test_moves_of_a_group_of_customers():
    handle, processor = _Handle(), CategoryMoves()
    processor.init(handle)
    first = [("a", "Low Risk", 1.0, 0), ("b", "High Risk", 5.0, 0), ("a", "High Risk", 2.0, 1)]
    assert _moves(processor, *first) == [("High Risk", 2.0, 1), ("High Risk", 5.0, 1)]
    assert _moves(processor, *first) == []
    assert _moves(processor, ("b", "Low Risk", 6.0, 2), ("c", "Low Risk", 3.0, 2)) == [
        ("High Risk", 5.0, -1), ("Low Risk", 3.0, 1), ("Low Risk", 6.0, 1)
    ]
    assert _moves(processor, ("a", "Low Risk", 7.0, 3)) == [("High Risk", 2.0, -1), ("Low Risk", 7.0, 1)]
    assert handle.reads == 4
