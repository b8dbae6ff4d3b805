"""chainsieve: UTXO ledger analytics as ordinary Spark DataFrame jobs.

The package turns stored block headers, transactions, inputs and outputs (or raw block
files) into a canonical main-chain ledger, then answers balance, statement, reward,
cluster, taint and payment-graph questions over it with built-in Spark operators.

Modules:
  sources    readers and writers: stored ledger tables, raw block files, user lists, edge files
  functions  column-level helpers: hex, Base58Check, hash160, script classification, secp256k1
  operators  DataFrame-in, DataFrame-out jobs: chain, spends, balances, reports, graph, taint
  plans      one function per named query, taking (spark, dataset folder)
  streaming  Structured Streaming versions of ingest and running aggregates
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
