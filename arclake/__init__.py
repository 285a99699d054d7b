"""arclake: a PySpark library for a paged comics-catalogue API.

It plans and fetches listing pages in parallel, keeps every response as it
came back, flattens the good responses into silver character and event
tables, completes truncated event rosters from their overflow pages, and
answers ranking, time-span, quality, history and network questions over
them.  Every operator is a function from DataFrames to a DataFrame, so
Catalyst sees whole plans and can prune, push down and pick join strategies.

Subpackages
-----------
functions  scalar column expressions (ids from URIs, dates, signing, JSON)
sources    page tables, snapshot storage and HTTP transports
operators  reusable DataFrame operators (nesting, spans, ranking, graphs)
plans      the jobs: landing, silver, gold, quality, history, network
streaming  Structured Streaming versions of the landing-to-silver flow
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
