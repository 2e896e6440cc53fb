-- Signed seed-0 XXH64 of each value in the caller's relation `texts`, following the published
-- specification. Arithmetic is modulo m = 2^64, and (x << r) % (m - 1) rotates x left by r bits.
WITH bytes AS (
    SELECT
        text,
        strlen(text) AS n,
        [('0x' || substr(hex(text), 2 * i + 1, 2))::INTEGER::UHUGEINT FOR i IN range(strlen(text))] AS b,
        11400714785074694791::UHUGEINT AS p1,
        14029467366897019727::UHUGEINT AS p2,
        1609587929392839161::UHUGEINT AS p3,
        9650029242287828579::UHUGEINT AS p4,
        2870177450012600261::UHUGEINT AS p5,
        18446744073709551616::UHUGEINT AS m,
        18446744073709551615::UHUGEINT AS ones
    FROM (SELECT DISTINCT text FROM texts WHERE text IS NOT NULL)
), words AS (
    SELECT *, [
        list_reduce(list_reverse(b[8 * i + 1:8 * i + 8]), lambda a, x: a * 256 + x)
        FOR i IN range(n // 8)
    ] AS w
    FROM bytes
), lanes AS (
    SELECT *, list_transform([(p1 + p2) % m, p2, m - m, m - p1], lambda seed, lane: list_reduce(
        [seed] || [w[4 * i + lane] FOR i IN range(n // 32)],
        lambda a, x: (((a + x * p2) % m) << 31) % ones * p1 % m
    )) AS v
    FROM words
), merged AS (
    SELECT *, (n::UHUGEINT + CASE WHEN n < 32 THEN p5 ELSE list_reduce(
        [((v[1] << 1) % ones + (v[2] << 7) % ones + (v[3] << 12) % ones + (v[4] << 18) % ones) % m] || v,
        lambda a, x: (xor(a, ((x * p2 % m) << 31) % ones * p1 % m) * p1 + p4) % m
    ) END) % m AS h1
    FROM lanes
), last_words AS (
    SELECT *, b[n // 8 * 8 + 1:] AS rest, list_reduce(
        [h1] || w[n // 32 * 4 + 1:],
        lambda a, x: ((xor(a, ((x * p2 % m) << 31) % ones * p1 % m) << 27) % ones * p1 + p4) % m
    ) AS h2
    FROM merged
), half_word AS (
    SELECT *, coalesce((
        (xor(h2, (rest[1] + (rest[2] << 8) + (rest[3] << 16) + (rest[4] << 24)) * p1 % m) << 23)
        % ones * p2 + p3
    ) % m, h2) AS h3
    FROM last_words
), last_bytes AS (
    SELECT *, list_reduce(
        [h3] || b[n // 4 * 4 + 1:], lambda a, x: (xor(a, x * p5 % m) << 11) % ones * p1 % m
    ) AS h4
    FROM half_word
), mixed AS (
    SELECT *, xor(h4, h4 >> 33) * p2 % m AS h5, xor(h5, h5 >> 29) * p3 % m AS h6, xor(h6, h6 >> 32) AS h
    FROM last_bytes
)
SELECT text, (h::HUGEINT - ((h >> 63) * m)::HUGEINT)::BIGINT AS hash FROM mixed
