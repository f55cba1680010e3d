"""Writers for topics, routed streams, report stores and snapshots."""
