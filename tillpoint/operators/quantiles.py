"""Exact quantiles and medians without gathering a column into one buffer.

Spark's exact ``median``/``percentile`` merge every distinct value of a group into one
aggregation buffer, so a global median over a large table lands in a single task.  Here the
exact order statistics are found by narrowing a bracket instead:

1. ``percentile_approx`` (a mergeable sketch, partial aggregation on every task) proposes a
   bracket [lo, hi] of values around each wanted rank;
2. one counting pass checks that the rank really lies in the bracket (values below lo, values
   inside) and gives the column's count;
3. once a bracket holds at most ``cap`` values, those values alone are sorted and the rank is
   read off; otherwise the sketch is asked again, restricted to the bracket.

Every pass is one distributed aggregate over the table for all columns and ranks at once; the
driver only ever sees a few numbers per rank and at most ``cap`` values per rank.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from math import floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class _Bracket:
    column: str
    rank: int | None            # 0-based rank among the column's non-null values
    fraction: float             # wanted rank as a fraction, before the count is known
    lo: float | None = None     # inclusive value bounds; None = unbounded
    hi: float | None = None
    below: int = 0              # non-null values strictly below lo
    size: int | None = None     # values inside [lo, hi]
    slack: float = 2.0          # bracket half-width in units of the sketch's rank error
    value: float | None = None
    done: bool = False
    stuck: bool = False         # the sketch can no longer narrow the bracket (heavy ties)


def _inside(b: _Bracket) -> Column:
    c = F.col(b.column)
    cond = c.isNotNull()
    if b.lo is not None:
        cond = cond & (c >= F.lit(b.lo))
    if b.hi is not None:
        cond = cond & (c <= F.lit(b.hi))
    return cond


def _positions(n: int, q: float) -> tuple[int, int, Fraction]:
    pos = Fraction(str(q)) * (n - 1)
    lo = floor(pos)
    return lo, min(lo + 1, n - 1) if pos != lo else lo, pos - lo


def exact_order_statistics(df: DataFrame, wanted: dict[str, list[float]], *, cap: int = 10_000,
                           accuracy: int = 10_000, max_rounds: int = 12
                           ) -> tuple[dict[str, int], dict[tuple[str, int], float]]:
    """Counts and the exact order statistics needed for quantiles ``wanted[column]``.

    Returns ``(counts, values)`` where ``values[(column, rank)]`` is the value of 0-based rank
    ``rank`` among the column's non-null values, for both neighbours of every quantile position.
    """
    columns = list(wanted)
    if not columns:
        return {}, {}
    # Round 0: one pass gives the counts and a first sketch bracket around every fraction.
    err = 1.0 / accuracy
    aggs = [F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)]
    proposals: list[tuple[str, float]] = []
    for c in columns:
        for q in sorted(set(wanted[c])):
            proposals.append((c, q))
    for j, (c, q) in enumerate(proposals):
        lo_f = max(0.0, q - 2 * err - 1e-12)
        hi_f = min(1.0, q + 2 * err + 1e-12)
        aggs.append(F.percentile_approx(F.col(c), [lo_f, hi_f], accuracy).alias(f"p_{j}"))
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n_{i}"]) for i, c in enumerate(columns)}

    brackets: dict[tuple[str, int], _Bracket] = {}
    for j, (c, q) in enumerate(proposals):
        n = counts[c]
        if n == 0:
            continue
        r_lo, r_hi, _ = _positions(n, q)
        guess = row[f"p_{j}"]
        for r in {r_lo, r_hi}:
            if (c, r) not in brackets:
                b = _Bracket(c, r, q)
                if guess is not None:
                    b.lo, b.hi = float(guess[0]), float(guess[1])
                brackets[(c, r)] = b
            else:
                b = brackets[(c, r)]
                if guess is not None and b.lo is not None:
                    b.lo, b.hi = min(b.lo, float(guess[0])), max(b.hi, float(guess[1]))

    for b in brackets.values():
        b.size = None
    _first_pass(df, list(brackets.values()), counts, cap, accuracy)

    for _ in range(max_rounds):
        todo = [b for b in brackets.values() if not b.done]
        if not todo:
            break
        small = [b for b in todo if b.size is not None and b.size <= cap]
        stuck = [b for b in todo if b not in small and b.stuck]
        large = [b for b in todo if b not in small and not b.stuck]
        if small:
            _resolve_small(df, small)
        for b in stuck:
            _resolve_by_counts(df, b)
        if large:
            before = {id(b): (b.lo, b.hi, b.size) for b in large}
            _refine(df, large, accuracy)
            _verify(df, large, counts)
            for b in large:
                if not b.done and (b.lo, b.hi, b.size) == before[id(b)]:
                    b.stuck = True
    for b in brackets.values():
        if not b.done:
            raise RuntimeError(f"exact order statistic of {b.column} did not converge")
    return counts, {k: b.value for k, b in brackets.items()}


def _first_pass(df: DataFrame, brackets: list[_Bracket], counts: dict[str, int], cap: int,
                accuracy: int) -> None:
    """Check every sketch bracket and, where the sketch's error bound keeps the values strictly
    inside it below ``cap``, resolve its ranks in the same pass.

    Per distinct (column, lo, hi): values below lo, equal to lo, equal to hi, and the values
    strictly between (sorted).  Ties at the ends are only counted, so a heavily repeated value
    never has to be collected; the values strictly between two sketch answers around rank
    q*n number at most about 6n/accuracy."""
    groups: dict[tuple[str, float | None, float | None], list[_Bracket]] = {}
    for b in brackets:
        groups.setdefault((b.column, b.lo, b.hi), []).append(b)
    aggs = []
    keys = list(groups)
    for i, (c, lo, hi) in enumerate(keys):
        v = F.col(c)
        if lo is None:
            continue
        aggs += [F.count_if(v < F.lit(lo)).alias(f"b{i}"), F.count_if(v == F.lit(lo)).alias(f"l{i}"),
                 F.count_if(v == F.lit(hi)).alias(f"h{i}")]
        strictly = (v > F.lit(lo)) & (v < F.lit(hi))
        if counts[c] * 6 <= cap * accuracy:
            aggs.append(F.sort_array(F.collect_list(F.when(strictly, v))).alias(f"v{i}"))
        else:
            aggs.append(F.count_if(strictly).alias(f"m{i}"))
    row = df.agg(*aggs).first() if aggs else None
    for i, key in enumerate(keys):
        c, lo, hi = key
        for b in groups[key]:
            if lo is None:
                b.lo, b.hi, b.below, b.size = None, None, 0, counts[c]
                continue
            below, eq_lo = int(row[f"b{i}"]), int(row[f"l{i}"])
            eq_hi = 0 if hi == lo else int(row[f"h{i}"])
            inside = row[f"v{i}"] if f"v{i}" in row else None
            m_in = len(inside) if inside is not None else int(row[f"m{i}"])
            pos = b.rank - below
            if pos < 0 or pos >= eq_lo + m_in + eq_hi:
                # the sketch missed: reopen and let the narrowing loop take over
                b.lo, b.hi, b.below, b.size = None, None, 0, counts[c]
                b.slack *= 4
            elif pos < eq_lo:
                b.value, b.done = lo, True
            elif pos >= eq_lo + m_in:
                b.value, b.done = hi, True
            elif inside is not None:
                b.value, b.done = float(inside[pos - eq_lo]), True
            else:
                b.below, b.size = below, eq_lo + m_in + eq_hi


def _verify(df: DataFrame, brackets: list[_Bracket], counts: dict[str, int]) -> None:
    """Count values below and inside each proposed bracket; keep brackets that hold the rank,
    fall back to the previous bracket (widening the next proposal) otherwise."""
    aggs = []
    for i, b in enumerate(brackets):
        c = F.col(b.column)
        below = F.lit(False) if b.lo is None else (c < F.lit(b.lo))
        aggs.append(F.count_if(below).alias(f"b_{i}"))
        aggs.append(F.count_if(_inside(b)).alias(f"m_{i}"))
    row = df.agg(*aggs).first()
    for i, b in enumerate(brackets):
        below, size = int(row[f"b_{i}"]), int(row[f"m_{i}"])
        if below <= b.rank < below + size:
            b.below, b.size = below, size
            if b.lo is not None and b.lo == b.hi:
                b.value, b.done = b.lo, True
        else:
            # The sketch missed (it gives no hard guarantee): reopen the bracket and widen.
            b.lo, b.hi, b.below, b.size = None, None, 0, counts[b.column]
            b.slack *= 4


def _refine(df: DataFrame, brackets: list[_Bracket], accuracy: int) -> None:
    """Ask the sketch again, over the current bracket only, for a narrower bracket."""
    aggs = []
    for i, b in enumerate(brackets):
        m = max(b.size or 1, 1)
        rel = b.rank - b.below
        d = b.slack * m / accuracy + 2
        lo_f = max(0.0, (rel - d) / max(m - 1, 1))
        hi_f = min(1.0, (rel + d) / max(m - 1, 1))
        aggs.append(F.percentile_approx(F.when(_inside(b), F.col(b.column)), [lo_f, hi_f],
                                        accuracy).alias(f"p_{i}"))
    row = df.agg(*aggs).first()
    for i, b in enumerate(brackets):
        guess = row[f"p_{i}"]
        if guess is not None:
            b.lo, b.hi = float(guess[0]), float(guess[1])


def _resolve_small(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Sort the few values inside each bracket and read the rank off."""
    aggs = [F.sort_array(F.collect_list(F.when(_inside(b), F.col(b.column)))).alias(f"v_{i}")
            for i, b in enumerate(brackets)]
    row = df.agg(*aggs).first()
    for i, b in enumerate(brackets):
        values = row[f"v_{i}"]
        b.value, b.done = float(values[b.rank - b.below]), True


def _resolve_by_counts(df: DataFrame, b: _Bracket) -> None:
    """A bracket the sketch cannot split holds few distinct values repeated many times:
    count rows per distinct value inside it and walk the counts to the rank."""
    rows = (df.where(_inside(b)).groupBy(b.column).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(b.column).collect())
    pos = b.rank - b.below
    for r in rows:
        if pos < r["n"]:
            b.value, b.done = float(r[b.column]), True
            return
        pos -= r["n"]
    raise RuntimeError(f"rank outside the bracket of {b.column}")


def exact_quantiles(df: DataFrame, columns: list[str], probabilities: list[float], **kw
                    ) -> dict[str, list[float | None]]:
    """Exact quantiles with linear interpolation between order statistics at position
    q * (n - 1), counted from 0 -- the usual "linear" definition.  NULL for an empty column."""
    counts, values = exact_order_statistics(df, {c: list(probabilities) for c in columns}, **kw)
    out: dict[str, list[float | None]] = {}
    for c in columns:
        n = counts.get(c, 0)
        res: list[float | None] = []
        for q in probabilities:
            if n == 0:
                res.append(None)
                continue
            r_lo, r_hi, frac = _positions(n, q)
            a, b = values[(c, r_lo)], values[(c, r_hi)]
            res.append(a if frac == 0 else a + (b - a) * float(frac))
        out[c] = res
    return out


def exact_medians(df: DataFrame, columns: list[str], **kw) -> dict[str, float | None]:
    """Exact medians; for an even count the midpoint of the two middle values."""
    counts, values = exact_order_statistics(df, {c: [0.5] for c in columns}, **kw)
    out: dict[str, float | None] = {}
    for c in columns:
        n = counts.get(c, 0)
        if n == 0:
            out[c] = None
            continue
        r_lo, r_hi, _ = _positions(n, 0.5)
        out[c] = (values[(c, r_lo)] + values[(c, r_hi)]) / 2.0
    return out


def order_statistics_at_ranks(df: DataFrame, ranks: dict[str, list[int]], counts: dict[str, int],
                              *, cap: int = 10_000, accuracy: int = 10_000, max_rounds: int = 12
                              ) -> dict[tuple[str, int], float]:
    """Exact values at given 0-based ranks (``counts`` = non-null values per column, known).
    Same bracketing as ``exact_order_statistics``."""
    brackets: dict[tuple[str, int], _Bracket] = {}
    for c, rs in ranks.items():
        for r in rs:
            if 0 <= r < counts.get(c, 0):
                brackets[(c, r)] = _Bracket(c, r, r / max(counts[c] - 1, 1),
                                            size=counts[c])
    for _ in range(max_rounds):
        todo = [b for b in brackets.values() if not b.done]
        if not todo:
            break
        small = [b for b in todo if b.size is not None and b.size <= cap]
        stuck = [b for b in todo if b not in small and b.stuck]
        large = [b for b in todo if b not in small and not b.stuck]
        if small:
            _resolve_small(df, small)
        for b in stuck:
            _resolve_by_counts(df, b)
        if large:
            before = {id(b): (b.lo, b.hi, b.size) for b in large}
            _refine(df, large, accuracy)
            _verify(df, large, counts)
            for b in large:
                if not b.done and (b.lo, b.hi, b.size) == before[id(b)]:
                    b.stuck = True
    for b in brackets.values():
        if not b.done:
            raise RuntimeError(f"order statistic of {b.column} did not converge")
    return {k: b.value for k, b in brackets.items()}
