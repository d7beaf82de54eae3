"""The placement kernel against a naive loop, on random fleets of every size."""

import random

import pytest

from fleetalloc.operators.placement import Fleet


def naive(policy, fleet, tasks):
    cf, mf, cu = (list(x) for x in fleet)
    out = []
    for c, m in tasks:
        best = None
        for i in range(len(cf)):
            if cf[i] >= c and mf[i] >= m:
                score = cf[i] if policy == "best_fit" else cu[i]
                if best is None or score < best[0]:
                    best = (score, i)
        if best is None:
            out.append(-1)
            continue
        i = best[1]
        cf[i] -= c
        mf[i] -= m
        cu[i] += c
        out.append(i)
    return out


@pytest.mark.parametrize("policy", ["best_fit", "least_loaded"])
@pytest.mark.parametrize("size", [0, 1, 5, 32, 33, 200])
@pytest.mark.parametrize("seed", range(4))
def test_kernel_equals_naive_loop(policy, size, seed):
    rnd = random.Random(seed * 1000 + size)
    # Few distinct values, so ties and exact fits are common; some servers start overcommitted.
    cf = [rnd.choice([-4, 0, 4, 8, 16, 16, 32]) for _ in range(size)]
    mf = [rnd.choice([-1, 0, 8, 64, 64, 512]) for _ in range(size)]
    cu = [rnd.choice([0, 0, 4, 12]) for _ in range(size)]
    tasks = [(rnd.choice([-2, 0, 1, 2, 4, 8, 40]), rnd.choice([0, 1, 8, 64, 600])) for _ in range(400)]
    fleet = Fleet(policy, [f"s{i}" for i in range(size)], cf, mf, cu)
    assert [fleet.place(c, m) for c, m in tasks] == naive(policy, (cf, mf, cu), tasks)


@pytest.mark.parametrize("policy", ["best_fit", "least_loaded"])
@pytest.mark.parametrize("size", [0, 1, 3, 32, 40])
@pytest.mark.parametrize("seed", range(4))
def test_run_of_tasks_equals_one_by_one(policy, size, seed):
    import numpy as np

    rnd = random.Random(seed * 7 + size)
    # A small, mostly full fleet: long runs of rejections between placements.
    cf = [rnd.choice([-2, 0, 1, 3, 8]) for _ in range(size)]
    mf = [rnd.choice([0, 2, 8, 64]) for _ in range(size)]
    cu = [rnd.choice([0, 5]) for _ in range(size)]
    tasks = [(rnd.choice([-1, 0, 1, 2, 9, 50]), rnd.choice([0, 1, 9, 100])) for _ in range(3000)]
    known = [rnd.random() > 0.05 for _ in tasks]
    one = Fleet(policy, [f"s{i}" for i in range(size)], cf, mf, cu)
    expected = [one.place(c, m) if k else -1 for (c, m), k in zip(tasks, known)]
    run = Fleet(policy, [f"s{i}" for i in range(size)], cf, mf, cu)
    got = run.place_run(np.array([c for c, _ in tasks]), np.array([m for _, m in tasks]), np.array(known))
    assert got == expected
    assert run.state() == one.state()
