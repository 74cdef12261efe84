"""Models trained on the network with Spark ML. Features are built with distributed joins."""
