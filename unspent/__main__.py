from unspent.cli import main

main()
