"""Predefined queries with the signature ``(spark, folder)`` that run a job or report on a snapshot.

Snapshots are never modified. A job that writes, moves or deletes data gets its own working copy in
the cluster's shared folder, so these queries are a safe way to dry-run it.
"""
