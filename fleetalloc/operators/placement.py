"""The placement kernel: one pool's fleet, taking tasks one at a time.

It holds three integer arrays of the pool's servers (free CPU, free memory, CPU
in use) in ``server_seq`` order and answers one task at a time, so its memory is
the size of the fleet, not of the backlog.

Policies:

* ``best_fit``: among the servers the task fits, the one left with the least
  CPU (least ``cpu_free - cpu_required``; memory only filters).
* ``least_loaded``: among the servers the task fits, the one with the least
  absolute CPU in use, counting tasks placed earlier in the run.

Ties go to the first server, i.e. the lowest ``server_seq``.  A placed task
lowers the server's free capacity and raises its load for every later task; a
rejected task changes nothing.  Negative demands may fit and then give
capacity back.  Integer arithmetic keeps fits and ties exact.
"""

from __future__ import annotations

import bisect

import numpy as np

POLICIES = ("best_fit", "least_loaded")


# Fleets up to this many servers are scanned with a plain loop; larger ones
# keep a sorted index (below).  The scalar paths work on Python integers.
SMALL_FLEET = 32


class Fleet:
    """Servers of one pool with their current free capacity and load."""

    __slots__ = ("ids", "cpu_free", "mem_free", "cpu_used", "policy", "_small", "_order", "_arrays")

    def __init__(self, policy: str, ids, cpu_free, mem_free, cpu_used):
        if policy not in POLICIES:
            raise ValueError(f"unknown policy {policy!r}")
        self.policy = policy
        self.ids = list(ids)
        self._small = len(self.ids) <= SMALL_FLEET
        self.cpu_free = [int(x) for x in cpu_free]
        self.mem_free = [int(x) for x in mem_free]
        self.cpu_used = [int(x) for x in cpu_used]
        # A large fleet keeps (score, position) sorted, the score being free
        # CPU for best fit and CPU in use for least loaded.  For best fit the
        # first entry at or above the demand that also fits on memory is the
        # tightest fit; for least loaded the first entry that fits at all is
        # the least loaded one.  Ties go to the lowest position either way.
        # NumPy copies of the three columns serve the vectorised fallback.
        self._order = None
        self._arrays = None
        if not self._small:
            self._index()

    def _index(self) -> None:
        score = self.cpu_free if self.policy == "best_fit" else self.cpu_used
        self._order = sorted((v, i) for i, v in enumerate(score))
        self._arrays = tuple(np.asarray(a, dtype=np.int64) for a in (self.cpu_free, self.mem_free, self.cpu_used))

    def add(self, server_id, cpu: int, mem: int) -> int:
        """Put an idle server behind all others; returns its index."""
        j = len(self.ids)
        for column, value in (self.ids, server_id), (self.cpu_free, cpu), (self.mem_free, mem), (self.cpu_used, 0):
            column.append(value)
        if self._small:
            self._small = j < SMALL_FLEET
            if not self._small:
                self._index()
        else:
            bisect.insort(self._order, (cpu if self.policy == "best_fit" else 0, j))
            self._arrays = tuple(np.append(a, v) for a, v in zip(self._arrays, (cpu, mem, 0), strict=True))
        return j

    def choose(self, cpu: int, mem: int) -> int:
        """Index of the server that the policy gives the task, or -1 when it fits none."""
        return self._choose_small(cpu, mem) if self._small else self._choose_sorted(cpu, mem)

    def place(self, cpu: int, mem: int) -> int:
        """Like ``choose``, and uses up the chosen server's capacity."""
        j = self.choose(cpu, mem)
        if j >= 0:
            self.take(j, cpu, mem)
        return j

    def take(self, j: int, cpu: int, mem: int) -> None:
        """Use up capacity of server ``j``; negative amounts give it back."""
        if self._order is not None:
            score = self.cpu_free if self.policy == "best_fit" else self.cpu_used
            old = score[j]
            new = old - cpu if self.policy == "best_fit" else old + cpu
            del self._order[bisect.bisect_left(self._order, (old, j))]
            bisect.insort(self._order, (new, j))
        self.cpu_free[j] -= cpu
        self.mem_free[j] -= mem
        self.cpu_used[j] += cpu
        if self._arrays is not None:
            a_cf, a_mf, a_cu = self._arrays
            a_cf[j] -= cpu
            a_mf[j] -= mem
            a_cu[j] += cpu

    def hide(self, j: int) -> int:
        """Let server ``j`` take no task until ``show`` gets back what this returns."""
        free = self.mem_free[j]
        self.show(j, _MIN)
        return free

    def show(self, j: int, free: int) -> None:
        self.mem_free[j] = free
        if self._arrays is not None:
            self._arrays[1][j] = free

    def _choose_sorted(self, cpu: int, mem: int) -> int:
        keys = self._order
        cf, mf = self.cpu_free, self.mem_free
        best_fit = self.policy == "best_fit"
        # Best fit starts at the first server with enough CPU; least loaded
        # starts at the least loaded server and tests both resources.
        k = bisect.bisect_left(keys, (cpu, -1)) if best_fit else 0
        stop = min(len(keys), k + 16)
        while k < stop:
            i = keys[k][1]
            if mf[i] >= mem and (best_fit or cf[i] >= cpu):
                return i
            k += 1
        if k >= len(keys):
            return -1
        # A short scan finds the answer in the common case.  Otherwise (a
        # nearly full fleet) one vectorised pass finds the same server: the
        # least score among all fitting servers, ties to the lowest position.
        a_cf, a_mf, a_cu = self._arrays
        ok = (a_cf >= cpu) & (a_mf >= mem)
        if not ok.any():
            return -1
        score = a_cf if best_fit else a_cu
        j = int(np.where(ok, score, _MAX).argmin())
        if not ok[j]:
            # Only when a fitting server's score equals the sentinel itself.
            idx = np.flatnonzero(ok)
            j = int(idx[np.argmin(score[idx])])
        return j

    def _choose_small(self, cpu: int, mem: int) -> int:
        cf, mf = self.cpu_free, self.mem_free
        score = cf if self.policy == "best_fit" else self.cpu_used
        best, best_score = -1, None
        for i in range(len(cf)):
            if cf[i] >= cpu and mf[i] >= mem and (best < 0 or score[i] < best_score):
                best, best_score = i, score[i]
        return best

    def place_run(self, cpu, mem, known) -> list:
        """Place a run of tasks in order; returns each task's server index or -1.

        ``cpu``, ``mem`` are int64 arrays and ``known`` says which demands are
        non-null.  Tasks go one by one through ``place``.  Rejected tasks leave
        the fleet unchanged, so after a streak of rejections a
        vectorised test over a window of tasks finds the next task that fits
        any server and skips the rejected ones before it in one step.  An
        oversubscribed pool, where most tasks are rejected, is then walked at
        array speed, with exactly the result of the task-by-task loop.
        """
        n = len(cpu)
        out = [-1] * n
        if not self.ids:
            return out
        cl, ml, kl = cpu.tolist(), mem.tolist(), known.tolist()
        k, streak, width, indexed = 0, 0, 64, False
        while k < n:
            if streak < 32:
                j = self.place(cl[k], ml[k]) if kl[k] else -1
                out[k] = j
                streak, indexed = (streak + 1, indexed) if j < 0 else (0, False)
                k += 1
                continue
            e = min(n, k + width)
            if not indexed:
                # Servers by free CPU, with the most memory free on any server from there on.
                cf, mf = np.asarray(self.cpu_free, dtype=np.int64), np.asarray(self.mem_free, dtype=np.int64)
                by_cpu = np.argsort(cf)
                cf, most = cf[by_cpu], np.maximum.accumulate(mf[by_cpu][::-1])[::-1]
                indexed = True
            first = np.searchsorted(cf, cpu[k:e])
            fits = (first < len(cf)) & (most[np.minimum(first, len(cf) - 1)] >= mem[k:e]) & known[k:e]
            hit = np.flatnonzero(fits)
            if hit.size == 0:
                k, width = e, min(width * 2, 4096)
                continue
            t = k + int(hit[0])
            out[t] = self.place(cl[t], ml[t])
            k, streak, width, indexed = t + 1, 0, 64, False
        return out

    def state(self) -> tuple[list, list, list, list]:
        return (list(self.ids), list(self.cpu_free), list(self.mem_free), list(self.cpu_used))


_MAX, _MIN = np.iinfo(np.int64).max, np.iinfo(np.int64).min
