"""Factory functions for raw test records. Timestamps and amounts are passed as strings."""


def order(
    order_id: str | None,
    purchased: str | None = None,
    customer_id: str | None = "c",
    promised: str | None = None,
    delivered: str | None = None,
    **extra_fields: object,
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_purchase_timestamp": purchased,
        "order_estimated_delivery_date": promised,
        "order_delivered_customer_date": delivered,
        **extra_fields,
    }


def item(
    order_id: str, price: str | None = "1", number: int = 1, **extra_fields: object
) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": number,
        "price": price,
        **extra_fields,
    }


def make_payment(
    order_id: str, amount: str | None, number: int = 1, **extra_fields: object
) -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": number,
        "payment_value": amount,
        **extra_fields,
    }


def customer(
    customer_id: str, state: str | None = None, **extra_fields: object
) -> dict:
    return {"customer_id": customer_id, "customer_state": state, **extra_fields}


def make_customer_change(
    seq: int,
    customer_id: str,
    changed_at: str,
    state: str | None,
    batch_no: int = 0,
    op: str = "U",
) -> dict:
    keys = {"change_seq": seq, "customer_id": customer_id, "batch_no": batch_no}
    return {**keys, "op": op, "changed_at": changed_at, "customer_state": state}


def make_web_event(
    event_id: int,
    event_type: str,
    event_time: str,
    received_at: str = "",
    visitor: str = "v",
) -> dict:
    timestamps = {"event_time": event_time, "received_at": received_at or event_time}
    return {
        "event_id": event_id,
        "event_type": event_type,
        "visitor_id": visitor,
        **timestamps,
    }
