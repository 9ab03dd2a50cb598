"""Business analyses of activity, revenue, reliability, agents and customers."""
