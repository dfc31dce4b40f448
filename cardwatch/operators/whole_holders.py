"""Rolling features of holders whose rows fit into one task.

Most holders have few rows.  Theirs arrive in time order, many holders side by side,
and every frame is a range of positions: counts and sums are differences of running
totals, found for all rows at once.  Amounts are whole cents, so sums are exact.
:mod:`cardwatch.operators.features` divides busier holders over several tasks and
gives the same values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands for a missing amount where the greatest one is sought.
NONE = np.iinfo(np.int64).min


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, rows: int) -> Iterator[pa.Table]:
    """Batches joined to tables of about ``rows`` rows that don't divide a group of
    equal, neighbouring values of ``column``."""
    waiting: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        held += batch.num_rows
        if held >= rows:
            table = pa.Table.from_batches(waiting)
            last = int(_group_starts(table.column(column))[-1])
            if last:
                yield table.slice(0, last)
            waiting, held = table.slice(last).to_batches(), table.num_rows - last
    if held:
        yield pa.Table.from_batches(waiting)


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    """Equal numbers for equal values; -1 for null."""
    codes = column.combine_chunks().dictionary_encode()
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    return codes.indices.fill_null(-1).to_numpy().astype(np.int64)


def _group_starts(column: pa.ChunkedArray) -> np.ndarray:
    return np.flatnonzero(np.diff(_codes(column), prepend=-2))


def _whole_amounts(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decimals of up to 18 digits as whole numbers of their last place, 0 for null,
    and which aren't null."""
    amounts = column.combine_chunks()
    amounts = amounts.combine_chunks() if isinstance(amounts, pa.ChunkedArray) else amounts
    present = amounts.is_valid().to_numpy(zero_copy_only=False)
    halves = np.frombuffer(amounts.buffers()[1], np.int64)[2 * amounts.offset :][: 2 * len(amounts)]
    return np.where(present, halves[::2], 0), present


def totals(values: np.ndarray) -> np.ndarray:
    """Running totals, with a 0 in front."""
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


def greatest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The greatest value in each range, from maxima over runs of doubling length."""
    most = np.full(len(start), NONE)
    step = np.frexp((end - start).astype(float))[1] - 1
    run, length = values, 1
    for power in range(int(step.max(initial=-1)) + 1):
        here = np.flatnonzero(step == power)
        most[here] = np.maximum(run[start[here]], run[end[here] - length])
        run = np.maximum(run[:-length], run[length:]) if len(run) > length else run
        length *= 2
    return most


def frame_starts(group: np.ndarray, time: np.ndarray, frame: int) -> np.ndarray:
    """For each row the first row of its group that is at most ``frame`` earlier.
    Rows are ordered by group, numbered from 0, and time."""
    if not len(group):
        return np.zeros(0, np.int64)
    low, groups = int(time.min()), int(group[-1] - group[0]) + 1
    span = int(time.max()) - low + frame + 1
    if groups > 1 and groups * span >= 1 << 62:
        half = int(np.searchsorted(group, group[0] + groups // 2))
        return np.concatenate([frame_starts(group[:half], time[:half], frame), half + frame_starts(group[half:], time[half:], frame)])
    place = (group - group[0]) * span + (time - low) + frame
    return np.searchsorted(place, place - frame)


def distinct(codes: np.ndarray, group: np.ndarray, time: np.ndarray, frame: int, first: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many different values each frame holds.

    Occurrences of a value at most ``frame`` apart form a chain.  A value is in the
    frame if a chain of it has begun by its end and not ended before its start."""
    order = np.lexsort([time, codes, group])
    order = order[codes[order] >= 0]
    linked = (np.diff(codes[order]) == 0) & (np.diff(group[order]) == 0) & (np.diff(time[order]) <= frame)
    begins, ends = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.int64)
    begins[order] = ~np.append(False, linked)[: len(order)]
    ends[order] = ~np.append(linked, False)[: len(order)]
    begun, ended = totals(begins), totals(ends)
    return begun[end] - begun[first] - (ended[start] - ended[first])


def amount_statistics(cents: np.ndarray, present: np.ndarray, start: np.ndarray, end: np.ndarray, unit: float) -> dict[str, pa.Array]:
    """Total, mean, greatest and sample deviation of the amounts in each range."""
    exact = cents.astype(object)
    sums, squares, counts = totals(exact), totals(exact * exact), totals(present.astype(np.int64))
    n = counts[end] - counts[start]
    total, square = sums[end] - sums[start], squares[end] - squares[start]
    some, two = n > 0, n > 1
    whole = total.astype(float) / unit
    spread = (n * square - total * total).astype(float) / np.maximum(n * (n - 1), 1)
    return {
        "total": pa.array(whole, mask=~some),
        "avg": pa.array(whole / np.maximum(n, 1), mask=~some),
        "max": pa.array(greatest(np.where(present, cents, NONE), start, end) / unit, mask=~some),
        "stddev": pa.array(np.sqrt(spread) / unit, mask=~two),
    }


def holder_features(
    short: tuple[int, int], long: tuple[int, int], merchants: str | None, names: list[str], rows: int = 1 << 16
) -> Callable:
    """Adds the columns ``names`` to transactions ordered by holder, time and id.
    ``short`` and ``long`` are frames: days for the names, and microseconds.
    ``merchants`` tells which rows at the same merchant count: those "so far", or "all"."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "user_id", rows):
            found = features(table)
            for name in names:
                table = table.append_column(name, found[name])
            yield from table.combine_chunks().to_batches()

    def features(table: pa.Table) -> dict[str, pa.Array]:
        starts = _group_starts(table.column("user_id"))
        n = table.num_rows
        sizes = np.diff(starts, append=n)
        group, first = np.repeat(np.arange(len(starts)), sizes), np.repeat(starts, sizes)
        time = table.column("timestamp").combine_chunks().cast(pa.int64()).to_numpy()
        cents, present = _whole_amounts(table.column("amount"))
        unit = 10.0 ** table.schema.field("amount").type.scale
        merchant, location = _codes(table.column("merchant")), _codes(table.column("location"))
        # Rows of the same instant share their frame, which ends after the last of them.
        instant = np.flatnonzero((np.diff(time, prepend=0) != 0) | (np.diff(group, prepend=-1) != 0))
        end = np.repeat(np.append(instant[1:], n), np.diff(instant, append=n))
        out: dict[str, pa.Array] = {}
        for days, frame in (short, long):
            start = frame_starts(group, time, frame)
            out[f"transactions_last_{days}days"] = pa.array(end - start)
            for name, values in amount_statistics(cents, present, start, end, unit).items():
                out[f"{name}_amount_last_{days}days"] = values
        days, frame = long
        average = out[f"avg_amount_last_{days}days"]
        out["amount_vs_avg_ratio"] = ratio(pa.array(cents / unit, mask=~present), average)
        for name, codes in (("merchants", merchant), ("locations", location)):
            out[f"unique_{name}_last_{days}days"] = pa.array(distinct(codes, group, time, frame, first, start, end).astype(np.int32))
        absent = pc.equal(table.column("card_present"), False).fill_null(False).to_numpy()
        absent = totals(absent.astype(np.int64))
        absent = absent[end] - absent[start]
        out[f"card_not_present_last_{days}days"] = pa.array(absent)
        out["card_not_present_ratio"] = pa.array(absent / (end - start))
        before = np.maximum(np.arange(n) - 1, 0)
        has_before = np.arange(n) > first
        known = has_before & present[before]
        out["prev_transaction_amount"] = pa.array(cents[before] / unit, mask=~known)
        out["amount_diff_from_prev"] = pa.array((cents - cents[before]) / unit, mask=~(known & present))
        out["same_as_prev_location"] = pa.array((has_before & (location >= 0) & (location == location[before])).astype(np.int32))
        if merchants:
            out |= at_merchant(group, merchant, time, cents, present, unit)
        return out

    def at_merchant(group, merchant, time, cents, present, unit) -> dict[str, pa.Array]:
        """Of the holder's rows at the same merchant, so far or all."""
        order = np.lexsort([time, merchant, group])
        group, merchant, time = group[order], merchant[order], time[order]
        new_pair = (np.diff(group, prepend=-1) != 0) | (np.diff(merchant, prepend=-2) != 0)
        pair = np.flatnonzero(new_pair)
        start = np.repeat(pair, np.diff(pair, append=len(order)))
        instant = pair if merchants == "all" else np.flatnonzero(new_pair | (np.diff(time, prepend=0) != 0))
        end = np.repeat(np.append(instant[1:], len(order)), np.diff(instant, append=len(order)))
        found = amount_statistics(cents[order], present[order], start, end, unit)
        found = {f"user_merchant_{name}_amount": found[name] for name in ("avg", "max", "stddev")}
        found["user_merchant_txn_count"] = pa.array(end - start)
        back = pa.array(np.argsort(order))
        unknown = pa.array(merchant < 0)
        return {name: pc.if_else(unknown, pa.scalar(None, column.type), column).take(back) for name, column in found.items()}

    return add


def ratio(above: pa.Array, below: pa.Array) -> pa.Array:
    """The quotient; null where it isn't defined."""
    return pc.divide(above, pc.if_else(pc.equal(below, 0.0), pa.scalar(None, pa.float64()), below))
