"""Apache Spark maintenance jobs for large wikis.

``plans`` and ``streaming`` define the jobs. They read through ``sources``, write through ``sinks``
and are composed from DataFrame ``operators`` and column ``functions``.
"""
