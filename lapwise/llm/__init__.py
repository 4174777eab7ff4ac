"""Operators that turn raw text, pages and chats into training data.

Each module holds one operator as a ``DataFrame -> DataFrame`` function;
``queries`` applies them to the tables of a data folder.
"""
