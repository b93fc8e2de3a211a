"""The command-line entry point runs a named job and publishes its result."""

import os

from adfunnel.__main__ import main
from adfunnel.sources.sinks import versions


def test_cli_publishes_a_version(spark, root, scratch):
    out = scratch + "/health"
    assert main(["channel_health", os.path.join(root, "sf0.01"), out, "as_of=2026-04-30", "--min-rows", "1"]) == 0
    assert versions(spark, out) == [1]
    assert main(["spike_alerts", os.path.join(root, "sf0.01"), scratch + "/spikes", "--min-rows", "1"]) == 1
    assert versions(spark, scratch + "/spikes") == []
