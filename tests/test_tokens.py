"""Test token holdings and allowances against Python integer arithmetic. The calls built here are synthetic."""

import random
from collections import Counter, defaultdict

from chainhouse.operators.tokens import token_allowances, token_holdings
from chainhouse.sources.chain import open_chain
from tests.rows import (
    A,
    B,
    C,
    address,
    block,
    create_chain,
    read_served_transactions,
    tx,
    tx_hash,
    values,
    write_data_folder,
)

TRANSFER = "a9059cbb"
APPROVE = "095ea7b3"
TRANSFER_FROM = "23b872dd"
TOKEN, LARGEST = address(100), 2**256 - 1


def make_token_call(number, sender, selector, *args, token=TOKEN, **overrides):
    words = (
        value.to_bytes(32) if isinstance(value, int) else value.rjust(32, b"\x07")
        for value in args
    )
    return (
        tx(
            number,
            1,
            number,
            sender,
            token,
            input=bytes.fromhex(selector) + b"".join(words),
        )
        | overrides
    )


def replay_token_calls(data_dir):
    """Return the expected holdings and allowances after applying every call in chain order."""
    net_amounts = defaultdict(Counter)
    received_counts = Counter()
    sent_counts = Counter()
    allowances = {}
    for row in read_served_transactions(data_dir):
        calldata, token, sender = (
            row["input"] or b"",
            row["to_address"],
            row["from_address"],
        )
        selector = calldata[:4].hex()
        words = [
            calldata[start : start + 32] for start in range(4, len(calldata) - 31, 32)
        ]
        words = words if selector == TRANSFER_FROM else [bytes(12) + sender, *words]
        if not (
            row["success"]
            and token
            and selector in (TRANSFER, APPROVE, TRANSFER_FROM)
            and len(words) >= 3
        ):
            continue
        payer, payee, amount = words[0][12:], words[1][12:], int.from_bytes(words[2])
        if selector == APPROVE:
            allowances[token, payer, payee] = (
                row["transaction_hash"],
                row["block_number"],
                amount,
                [],
            )
            continue
        net_amounts[token].update({payee: amount})
        net_amounts[token].subtract({payer: amount})
        received_counts[token, payee] += 1
        sent_counts[token, payer] += 1
        if selector == TRANSFER_FROM and (token, payer, sender) in allowances:
            allowances[token, payer, sender][-1].append(amount)

    holding_rows = [
        (
            token,
            holder,
            received_counts[token, holder],
            sent_counts[token, holder],
            str(net),
            1 + sum(n > net for n in net_by_holder.values()),
        )
        for token, net_by_holder in net_amounts.items()
        for holder, net in net_by_holder.items()
    ]
    allowance_rows = [
        (
            *key,
            *approval_tx,
            str(amount),
            amount == LARGEST,
            len(withdrawals),
            str(max(amount - sum(withdrawals) * (amount < LARGEST), 0)),
        )
        for key, (*approval_tx, amount, withdrawals) in allowances.items()
    ]
    return sorted(holding_rows), sorted(allowance_rows)


def assert_matches_replay(spark, data_dir):
    holdings, allowances = replay_token_calls(data_dir)
    assert holdings and allowances
    assert values(token_holdings(open_chain(spark, data_dir))) == holdings
    assert values(token_allowances(open_chain(spark, data_dir))) == allowances


def test_sample_calls_match_replay(spark, sample_dir):
    assert_matches_replay(spark, sample_dir)


def test_random_calls_across_uint256_range_match_replay(spark, many_tasks, tmp_path):
    rng, rows = random.Random(0), []
    for number in range(1_500):
        sender, *parties = (
            address(rng.randrange(rng.choice([4, 4, 300]))) for _ in range(3)
        )
        selector = rng.choice([TRANSFER, APPROVE, TRANSFER_FROM, TRANSFER_FROM])
        amount = rng.choice(
            [0, 1, 2**32, LARGEST, LARGEST - 1, rng.getrandbits(rng.randint(1, 256))]
        )
        args = [*parties[: 1 + (selector == TRANSFER_FROM)], amount]
        token = address(1_000 + number % 3)
        index = rng.randrange(500)
        rows.append(
            make_token_call(
                number, sender, selector, *args, token=token, transaction_index=index
            )
        )
    assert_matches_replay(
        spark,
        write_data_folder(
            tmp_path, source_blocks=[block(1)], source_transactions=rows * 2
        ),
    )


def test_net_amounts_can_exceed_256_bits_and_ties_share_rank(spark):
    rows = [
        make_token_call(number, A, TRANSFER, payee, LARGEST)
        for number, payee in enumerate([B, B, C, C])
    ]
    rows += [
        make_token_call(4, B, TRANSFER, B, 5),
        make_token_call(5, B, TRANSFER, A, 1, success=None),
        make_token_call(6, B, TRANSFER_FROM, A, 1),
    ]
    assert values(token_holdings(create_chain(spark, [block(1)], rows))) == [
        (TOKEN, A, 0, 4, str(-4 * LARGEST), 3),
        (TOKEN, B, 3, 1, str(2 * LARGEST), 1),
        (TOKEN, C, 2, 0, str(2 * LARGEST), 1),
    ]


def test_allowance_counts_only_spender_withdrawals_after_latest_approval(spark):
    rows = [
        make_token_call(0, A, APPROVE, B, 50),
        make_token_call(1, B, TRANSFER_FROM, A, C, 40),
        make_token_call(2, A, APPROVE, B, 100),
        make_token_call(3, B, TRANSFER_FROM, A, C, 30),
        make_token_call(4, C, TRANSFER_FROM, A, B, 1),
        make_token_call(5, A, APPROVE, C, 0),
        make_token_call(6, C, TRANSFER_FROM, A, B, 1),
    ]
    assert values(token_allowances(create_chain(spark, [block(1)], rows))) == [
        (TOKEN, A, B, tx_hash(2), 1, "100", False, 1, "70"),
        (TOKEN, A, C, tx_hash(5), 1, "0", False, 1, "0"),
    ]
