"""DataFrame transformations.

`parsing`, `validation`, `windows` and `payloads` support both batch and streaming input. The other
modules are batch-only unless a function documents otherwise.
"""
