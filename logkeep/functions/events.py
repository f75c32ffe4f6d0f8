"""Column expressions for event types and event id bitmaps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names as emitted by the monitored application.
CHANGE = "Данные.Изменение"
LOGIN = "Сеанс.Аутентификация"
SESSION_END = "Сеанс.Закрытие"
COMMIT = "Транзакция.Фиксация"
ROLLBACK = "Транзакция.Откат"


def is_change() -> Column:
    """Whether the row is a data change that identifies the changed object. These rows form the change history."""
    return F.expr(f"event = '{CHANGE}' AND data_presentation <> ''")


def is_login() -> Column:
    """Whether the row is a login event with an identity in ``data``."""
    return F.expr(f"event = '{LOGIN}' AND data <> ''")


def is_audit_event() -> Column:
    """Whether the row is a change or login event, even an incomplete one."""
    return F.expr(f"event IN ('{CHANGE}', '{LOGIN}')")


def id_block() -> Column:
    """Return the 64-id block containing ``id``. Ids are sequential, so one bitmask per block stores them compactly."""
    return F.expr("id >> 6")


def id_bit() -> Column:
    """Return the bit that represents ``id`` in the bitmask of its ``id_block``."""
    return F.expr("1L << CAST(id & 63 AS INT)")
