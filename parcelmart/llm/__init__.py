"""Operators for building language-model training corpora from text tables.

Each module holds one operator with a general interface; :mod:`parcelmart.llm.queries` applies
them with production parameters to a folder of tables. Nothing else in the library imports this
package.
"""
