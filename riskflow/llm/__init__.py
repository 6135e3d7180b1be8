"""Prepare text corpora for language-model training: filter, deduplicate, tokenise, pack and shard.

The subpackage is optional: it uses the library's shared helpers, and nothing else imports it.
``jobs`` applies each operator to a directory of tables; the other modules take any DataFrame.
"""
