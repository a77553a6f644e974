"""The quote-aware split agrees with a plain Python splitter on random
lines: cells with commas are quoted, quotes inside quoted cells doubled.
The cell texts are random and made up for the test."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import lines_df
from ledgerlens.sources.exports import CONTRACTS, parse_contracts

_TEXT = st.text(alphabet="abcx0,\" ", max_size=6)


def _encode(cell: str) -> str:
    if any(ch in cell for ch in ',"'):
        return '"' + cell.replace('"', '""') + '"'
    return cell


def _record(cells: list[str]) -> str:
    return ",".join(_encode(c) for c in cells)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(_TEXT, min_size=6, max_size=6), min_size=1, max_size=25))
def test_split_matches_python(spark, rows):
    # The first cell must not read as the header name.
    rows = [["a" + r[0], *r[1:]] for r in rows]
    df = lines_df(spark, [_record(r) for r in rows])
    got = sorted(
        (r.line_no, r.address, r.bytecode, r.block_number)
        for r in parse_contracts(df).collect()
    )
    want = sorted(
        (i + 1, r[0] or None, r[1] or None, None if not r[5].isdigit() else int(r[5]))
        for i, r in enumerate(rows)
    )
    assert got == want
    assert CONTRACTS.width == 6
