"""Jobs and reports over the stored tables.

Every public function here takes ``(spark, root)``, where ``root`` is the
folder holding the input tables, and returns a DataFrame.  Reports only
read; jobs also write their layers under a fresh folder inside the
cluster's shared folder (``spark.checkpoint.dir``) and return a summary.
"""
