"""The credit-limit and churn jobs, each a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``.
Jobs that store tables or models do so in the :class:`~tabsmith.Workspace`
of that folder.  Expected-result SQL for a job, where one can state its result, sits
beside the job as a module constant named for what it computes.
"""
