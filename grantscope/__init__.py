"""grantscope: donation analytics over blockchain exports, built on Spark DataFrames.

The package turns raw explorer exports, attestation records, stored bridge
answers and stored chain-node answers into typed donation tables, and computes
reports over them.  Every step is a lazy DataFrame transformation, so Catalyst
plans the whole pipeline and the work scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
