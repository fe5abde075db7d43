"""Prebuilt jobs that run on a :class:`~rowtide.plans.dataset.Dataset` directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data accept extra
arguments for the output location and default to a scratch directory. Most jobs have a companion
``.sql`` file with the equivalent query in plain SQL; see :mod:`rowtide.plans.statements`.
"""
