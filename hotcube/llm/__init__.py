"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to the tables of a data folder.  Words are maximal runs
of bytes other than space and the control characters 0x09 to 0x0D, which is what
``bytes.split()`` finds.
"""
