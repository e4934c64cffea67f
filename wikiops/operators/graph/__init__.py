"""Graph algorithms over edge tables (``src``, ``dst``), using iterative joins and aggregations.

There is no depth limit. Each iteration is checkpointed to scratch storage, so query plans stay
small and a lost executor costs at most one iteration. Messages to a node are combined before the
shuffle, and joins use plain tables so that adaptive query execution can split partitions skewed
by high-degree nodes.
"""
