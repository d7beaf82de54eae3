"""Workload and capacity analytics on Spark.

Tables of tasks and servers go in; ranked backlogs, CPU and memory headroom,
feasible placements and capacity-constrained allocations come out.  Every job
is a DataFrame plan: pools (independent fleets) are the unit of parallelism,
and the only Python that runs on executors is the small placement kernel that
walks one pool's backlog in order.
"""

__all__ = ["schemas"]
