"""regaudit: Spark jobs that audit a machine-learning model registry.

The landed registry tables (registered models, model versions, training runs,
experiments, artifact files and failed lookups) are turned into one flat
inventory row per model version plus a family of lineage, ownership and
activity reports. Every job is a DataFrame plan: Catalyst plans the joins and
aggregations, and Python runs only inside Arrow-batched UDFs for the few steps
Spark has no built-in for (YAML documents, strict JSON, Unicode case folding).
"""

__all__ = ["session"]
