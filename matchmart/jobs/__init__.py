"""Jobs that write output: staging, screening, layer refreshes, the dashboard and late-data merges.

They share one output location, which contains a versioned folder for each of ``staging``,
``screened``, ``rel``, ``dwh`` and ``dashboard``.
"""
