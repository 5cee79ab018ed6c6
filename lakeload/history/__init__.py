"""Versioned tables: time travel, change feeds, restores and retention.

A versioned table is backed by two regular tables. ``rows`` stores the data, tagged with the
``load_version`` that wrote it. ``commits`` is the commit log, with one row per completed load
containing ``load_version``, ``load_ts`` and ``load_mode``. Uncommitted rows are not visible to
readers, and an 'overwrite' commit supersedes all earlier versions.
"""
