"""Structured Streaming versions of the jobs.

Events can arrive weeks late and none may be dropped, so Spark cannot use a watermark to evict
state. Stateful jobs therefore keep their state in persistent tables, where it can be pruned by
date, rather than in a state store that would grow without bound.
"""
