"""Generic DataFrame operators that don't depend on any particular table.

Arguments named ``by``, ``keys`` or ``columns`` hold column names. Arguments that describe a single quantity,
such as ``value``, ``score`` or ``truth``, may be any SQL expression. Input column names must not start with an
underscore or collide with an operator's output columns.
"""
