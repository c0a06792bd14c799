"""Pipeline jobs that compose sources and operators and persist the resulting tables."""
