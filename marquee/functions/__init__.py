"""Column expressions shared by the operators: text parsing, codecs, tokenizing.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""
