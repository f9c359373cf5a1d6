"""The workout warehouse built on the generic operators."""
