"""offgrid: Spark jobs for telemetry from fleets of off-grid battery and solar loggers.

Loggers sample four analog channels (battery current, system voltage, solar
current, solar voltage), keep a ring of ten-minute readings and serve small
text pages. A poller lands those pages as raw responses. This package turns the
landed pages and stored tables into clean history, charge reports, seasonal
profiles, battery state of charge, clock-drift models and JSON feeds, all as
DataFrame plans that partition by device and scale with the fleet.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
