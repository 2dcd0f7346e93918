"""quire: curate and audit books drawn from a large tagged, rated puzzle corpus on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators grouped by stage:

* ``quire.sources``   -- readers and writers: the raw export, book requests,
  book documents, rendered files, catalog snapshots.
* ``quire.functions`` -- column expressions and the small chess-rules helper.
* ``quire.operators`` -- enrichment, tag handling, corpus reports, quota
  selection, layout, profiles and audits.
* ``quire.plans``     -- end-to-end jobs that read tables from a folder and
  chain the operators; the named queries and the writing jobs live here.
"""

__all__ = ["session"]
