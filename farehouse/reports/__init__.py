"""Finance, marketing and operations reports built on the marts."""
