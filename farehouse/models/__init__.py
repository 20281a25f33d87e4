"""DataFrame transformations for the warehouse's staging, intermediate and mart layers."""
