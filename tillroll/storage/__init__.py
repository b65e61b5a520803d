"""Fault-tolerant output writers that let a job restart safely after any interruption."""
